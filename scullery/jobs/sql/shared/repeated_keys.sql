WITH sizes AS (
    SELECT batch_no, 'restaurant_key' AS rule_name, count(*) AS n FROM staged_restaurants GROUP BY batch_no, camis
    UNION ALL
    SELECT batch_no, 'inspection_grain', count(*) FROM staged_inspections
    GROUP BY batch_no, camis, inspection_date, inspection_program, inspection_type
    UNION ALL
    SELECT batch_no, 'inspection_day_grain', count(*) FROM staged_inspections
    GROUP BY batch_no, camis, inspection_date::DATE, inspection_program, inspection_type
)
SELECT batch_no, rule_name, count(*) FILTER (n > 1) AS repeated_keys,
       coalesce(sum(n - 1), 0)::BIGINT AS violations, violations = 0 AS passed
FROM (SELECT DISTINCT batch_no, unnest(['restaurant_key', 'inspection_grain', 'inspection_day_grain']) AS rule_name FROM sizes)
LEFT JOIN sizes USING (batch_no, rule_name)
GROUP BY batch_no, rule_name
