SELECT reject_reason, payload ->> 'boro' AS boro, payload ->> 'inspection_program' AS inspection_program,
       count(*) AS row_count, count(*) FILTER ((payload -> 'is_critical')::VARCHAR = 'true') AS critical_rows,
       count(*) FILTER (camis IN (SELECT camis FROM stored_restaurants)) AS known_restaurant_rows,
       avg(CASE WHEN json_type(payload, 'score') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (payload ->> 'score')::DOUBLE END) AS avg_score
FROM {{payloads}}
GROUP BY 1, 2, 3
