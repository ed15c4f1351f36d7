WITH gaps AS (
    SELECT *, inspection_date - lag(inspection_date) OVER (PARTITION BY camis ORDER BY inspection_date) AS gap
    FROM stored_inspections
    WHERE inspection_date IS NOT NULL
)
SELECT camis, min(inspection_date) AS cycle_start, max(inspection_date) AS cycle_end, count(*) AS inspections,
       count(*) FILTER (is_closed) AS closures, max(score) AS worst_score
FROM (SELECT *, count(*) FILTER (gap > 120) OVER (PARTITION BY camis ORDER BY inspection_date) AS cycle_no FROM gaps)
GROUP BY camis, cycle_no
