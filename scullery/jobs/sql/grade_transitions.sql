SELECT grade AS from_grade, next_grade AS to_grade, count(*) AS transitions,
       round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY grade)) / 10 AS pct_of_from,
       avg(next_date - inspection_date) AS avg_days, median(next_date - inspection_date) AS median_days
FROM {{follow_ups}}
WHERE next_grade IS NOT NULL
GROUP BY grade, next_grade
