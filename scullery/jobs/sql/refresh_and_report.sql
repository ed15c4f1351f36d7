SELECT boro, count(*) FILTER (grade = 'A') AS grade_a, count(*) FILTER (grade = 'B') AS grade_b,
       count(*) FILTER (grade = 'C') AS grade_c, grade_a + grade_b + grade_c AS graded_inspections,
       round(1000 * grade_a / graded_inspections) / 10 AS pct_a
FROM {{inspections}} JOIN {{restaurants}} USING (load_date, camis)
WHERE load_date = {{latest_date}} AND boro IS NOT NULL
GROUP BY boro
HAVING graded_inspections > 0
ORDER BY boro DESC
