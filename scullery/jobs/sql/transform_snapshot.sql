WITH facts AS (FROM {{inspections}} WHERE load_date = {{latest_date}})
SELECT load_date, raw_rows, null_raw_ids, duplicate_rows, quarantined_rows AS quarantine_rows, kept_rows,
       restaurants AS restaurant_rows, inspections AS inspection_rows, violations AS violation_rows,
       (SELECT count(*) FROM facts WHERE is_uninspected) AS uninspected_inspections,
       (SELECT count(*) FROM facts WHERE inspection_date IS NULL) AS undated_inspections
FROM {{balance}} JOIN {{loadability}} USING (load_date)
WHERE load_date = {{latest_date}}
