WITH days AS (
    SELECT DISTINCT camis, violation_code, inspection_date FROM stored_violations WHERE is_critical AND inspection_date IS NOT NULL
), marked AS (
    SELECT a.*, a.inspection_date - b.inspection_date <= 365 AS is_repeat
    FROM days AS a
    ASOF LEFT JOIN days AS b ON a.camis = b.camis AND a.violation_code = b.violation_code AND a.inspection_date > b.inspection_date
)
SELECT violation_code, count(*) AS occurrences, count(*) FILTER (is_repeat) AS repeats,
       count(DISTINCT camis) FILTER (is_repeat) AS repeat_restaurants, round(1000 * repeats / occurrences) / 10 AS pct_repeat
FROM marked
GROUP BY violation_code
