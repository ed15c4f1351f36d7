-- Each table's rows before and after the latest snapshot is offered to the warehouse.
SELECT table_name, row_count AS rows_before,
       CASE table_name WHEN 'dim_restaurant' THEN restaurants WHEN 'fct_inspection' THEN inspections
                       WHEN 'fct_violation' THEN violations ELSE quarantined END AS rows_built,
       if(loadable, rows_built, rows_before) AS rows_after, loadable AS published, max_id
FROM {{stored_tables}}
JOIN {{loadability}} ON load_date = {{latest_date}}
