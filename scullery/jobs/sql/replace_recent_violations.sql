SELECT a.* EXCLUDE (loaded_at), 'stored' AS origin
FROM stored_violations AS a
ANTI JOIN (FROM {{daily_inspections}} WHERE (inspection_date < {{cutoff}}) IS NOT TRUE) AS b
    ON (a.camis, a.inspection_date, a.inspection_program, a.inspection_type)
       IS NOT DISTINCT FROM (b.camis, b.inspection_date, b.inspection_program, b.inspection_type)
UNION ALL
SELECT (SELECT coalesce(max(violation_id), 0) FROM stored_violations) + row_number() OVER (ORDER BY src_ord),
       * EXCLUDE (load_date, src_ord) REPLACE (inspection_date::DATE AS inspection_date), 'snapshot'
FROM {{violations}}
WHERE load_date = {{latest_date}} AND (inspection_date < {{cutoff}}) IS NOT TRUE
