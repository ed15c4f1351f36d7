SELECT row_number() OVER (ORDER BY src_ord) AS inspection_id, * EXCLUDE (load_date, src_ord)
FROM {{inspections}}
WHERE load_date = {{latest_date}}
