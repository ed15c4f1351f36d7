SELECT row_number() OVER (PARTITION BY batch_no ORDER BY row_ord) AS violation_id, * FROM staged_violations
