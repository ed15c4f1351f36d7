-- The size, highest id and distinct restaurants of each stored table.
SELECT 'dim_restaurant' AS table_name, count(*) AS row_count, NULL::BIGINT AS max_id, count(DISTINCT camis) AS distinct_camis
FROM stored_restaurants
UNION ALL SELECT 'fct_inspection', count(*), max(inspection_id), count(DISTINCT camis) FROM stored_inspections
UNION ALL SELECT 'fct_violation', count(*), max(violation_id), count(DISTINCT camis) FROM stored_violations
UNION ALL SELECT 'quarantine', count(*), max(quarantine_id), count(DISTINCT camis) FROM stored_quarantine
