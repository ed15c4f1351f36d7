WITH readings AS (
    SELECT load_date, unnest(['grade_date', 'record_date']) AS column_name,
           unnest([raw.grade_date, raw.record_date]) AS raw_value, unnest([grade_date, record_date]) AS parsed
    FROM {{cleaned}}
    WHERE fate <> 'duplicate'
)
SELECT load_date, column_name,
       (row_number() OVER (PARTITION BY load_date, column_name ORDER BY count(*) DESC, raw_value))::INT AS value_rank,
       raw_value, count(*) AS row_count
FROM readings
WHERE raw_value IS NOT NULL AND parsed IS NULL
GROUP BY load_date, column_name, raw_value
QUALIFY value_rank <= 5
