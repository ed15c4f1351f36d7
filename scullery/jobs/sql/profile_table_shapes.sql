SELECT unnest(['dim_restaurant', 'fct_inspection', 'fct_violation', 'quarantine']) AS table_name,
       unnest([restaurants, inspections, violations, quarantined]) AS row_count, unnest([10, 10, 8, 5]) AS column_count
FROM {{loadability}}
WHERE load_date = {{latest_date}}
