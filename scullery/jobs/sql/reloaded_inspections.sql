WITH verdict AS (SELECT loadable FROM {{loadability}} WHERE load_date = {{latest_date}})
SELECT row_number() OVER (ORDER BY src_ord) AS inspection_id,
       * EXCLUDE (src_ord) REPLACE (TRY_CAST(score AS DECIMAL(5, 1)) AS score)
FROM {{daily_inspections}}
WHERE (FROM verdict)
UNION ALL
SELECT * EXCLUDE (loaded_at) FROM stored_inspections WHERE NOT (FROM verdict)
