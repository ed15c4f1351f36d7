SELECT boro, A AS grade_a, B AS grade_b, C AS grade_c, A + B + C AS graded_inspections,
       round(1000 * grade_a / graded_inspections) / 10 AS pct_a
FROM (PIVOT {{described}} ON grade IN ('A', 'B', 'C') USING count(*) GROUP BY boro)
WHERE boro IS NOT NULL AND graded_inspections > 0
ORDER BY boro DESC
