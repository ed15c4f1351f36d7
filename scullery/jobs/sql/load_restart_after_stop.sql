SELECT phase, table_name,
       if(phase = 'stopped', rows_before, rows_after) AS visible_rows,
       CASE WHEN phase = 'stopped' OR NOT published THEN max_id
            WHEN table_name <> 'dim_restaurant' THEN nullif(rows_after, 0) END AS max_id
FROM (SELECT *, unnest(['stopped', 'restarted', 'repeated']) AS phase FROM {{reload}})
