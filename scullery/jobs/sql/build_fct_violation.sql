SELECT row_number() OVER (ORDER BY src_ord) AS violation_id, * EXCLUDE (load_date, src_ord)
FROM {{violations}}
WHERE load_date = {{latest_date}}
