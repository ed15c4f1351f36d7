WITH sides AS (
    SELECT inspection_id, src_ord,
           struct_pack(camis, inspection_date, inspection_program, inspection_type) AS grain,
           struct_pack(action, score := TRY_CAST(score AS DECIMAL(5, 1)), grade, grade_date, is_closed, is_uninspected) AS outcome
    FROM (
        FROM stored_inspections
        UNION ALL BY NAME
        FROM {{daily_inspections}} WHERE (inspection_date < {{cutoff}}) IS NOT TRUE
    )
)
SELECT unnest(coalesce(a.grain, b.grain)),
       coalesce(a.inspection_id, (SELECT coalesce(max(inspection_id), 0) FROM stored_inspections)
                                 + row_number() OVER (PARTITION BY a.inspection_id ORDER BY b.src_ord)) AS inspection_id,
       unnest(coalesce(b.outcome, a.outcome)),
       CASE WHEN a.inspection_id IS NULL THEN 'inserted'
            WHEN b.src_ord IS NOT NULL AND a.outcome IS DISTINCT FROM b.outcome THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM (FROM sides WHERE src_ord IS NULL) AS a
FULL JOIN (FROM sides WHERE src_ord IS NOT NULL) AS b ON a.grain IS NOT DISTINCT FROM b.grain
