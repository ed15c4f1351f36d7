SELECT grade AS starting_grade, count(next_grade) AS with_followup, count(*) FILTER (next_grade = 'A') AS improved_to_a,
       round(1000 * improved_to_a / nullif(with_followup, 0)) / 10 AS pct_to_a
FROM {{follow_ups}}
WHERE grade <> 'A'
GROUP BY starting_grade
ORDER BY starting_grade
