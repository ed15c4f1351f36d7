WITH events AS (
    SELECT *, first_value(CASE WHEN is_closed IS NOT TRUE THEN struct_pack(inspection_date, inspection_id) END IGNORE NULLS)
              OVER (PARTITION BY camis ORDER BY inspection_date, inspection_id
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS reopening
    FROM stored_inspections
    WHERE inspection_date IS NOT NULL AND (is_closed OR action ILIKE '%re-opened%')
)
SELECT first(inspection_id ORDER BY inspection_date, inspection_id) AS inspection_id, camis,
       min(inspection_date) AS closed_on, count(*) AS closures,
       reopening.inspection_date AS reopened_on, (reopened_on - closed_on)::INT AS days_closed
FROM events
WHERE is_closed
GROUP BY camis, reopening
