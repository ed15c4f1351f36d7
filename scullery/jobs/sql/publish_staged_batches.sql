WITH verdicts AS (
    SELECT batch_no, bool_and(passed) AS published, max(if(published, batch_no, NULL)) OVER (ORDER BY batch_no) AS visible_batch
    FROM (FROM {{repeated_keys}} UNION ALL BY NAME FROM {{bad_values}}
          UNION ALL BY NAME FROM {{misfits}} UNION ALL BY NAME FROM {{orphans}})
    GROUP BY batch_no
), sent AS (
    SELECT batch_no, unnest(['dim_restaurant', 'fct_inspection', 'fct_violation']) AS table_name,
           unnest([count(*) FILTER (source = 'staged_restaurants'), count(*) FILTER (source = 'staged_inspections'),
                   count(*) FILTER (source = 'staged_violations')]) AS rows_sent
    FROM {{staged}}
    GROUP BY batch_no
)
SELECT sent.*, published, visible_batch, coalesce(seen.rows_sent, 0) AS visible_rows
FROM sent JOIN verdicts USING (batch_no)
LEFT JOIN sent AS seen ON seen.batch_no = visible_batch AND seen.table_name = sent.table_name
