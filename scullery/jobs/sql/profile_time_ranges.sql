WITH readings AS (
    SELECT load_date, unnest(['inspection_date', 'grade_date', 'record_date']) AS column_name,
           unnest([inspection_time, grade_date, record_date]) AS moment
    FROM {{cleaned}}
)
SELECT load_date, column_name, count(moment) AS readable_rows, min(moment) AS least, max(moment) AS greatest,
       count(*) FILTER (moment > load_date) AS future_rows
FROM readings
GROUP BY ALL
