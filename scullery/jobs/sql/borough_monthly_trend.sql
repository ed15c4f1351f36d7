SELECT boro, inspection_month, count(*) AS inspections, count(*) FILTER (is_closed) AS closures,
       round(1000 * sum(is_a) / count(is_a)) / 10 AS pct_a,
       round(1000 * sum(sum(is_a)) OVER twelve / sum(count(is_a)) OVER twelve) / 10 AS pct_a_12m
FROM {{described}}
WHERE inspection_date IS NOT NULL AND boro IS NOT NULL
GROUP BY boro, inspection_month
WINDOW twelve AS (PARTITION BY boro ORDER BY inspection_month RANGE INTERVAL 11 MONTHS PRECEDING)
