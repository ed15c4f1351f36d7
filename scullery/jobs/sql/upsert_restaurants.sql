WITH source AS (SELECT * EXCLUDE (load_date, src_ord) FROM {{restaurants}} WHERE load_date = {{latest_date}}),
old AS (SELECT * EXCLUDE (loaded_at) FROM stored_restaurants)
SELECT *, 'retained' AS change_type FROM old ANTI JOIN source USING (camis)
UNION ALL
SELECT *, 'unchanged' FROM (FROM source INTERSECT FROM old)
UNION ALL
SELECT *, if(camis IN (SELECT camis FROM old), 'updated', 'inserted') FROM (FROM source EXCEPT FROM old)
