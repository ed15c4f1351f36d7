SELECT key AS field_name,
       lower(regexp_replace(key, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS column_name,
       count(*) FILTER (type <> 'NULL') AS filled_records,
       count(*) FILTER (type IN ('OBJECT', 'ARRAY')) AS nested_records,
       nested_records > 0 AS dropped,
       count(*) OVER (PARTITION BY column_name) > 1 AS collides
FROM {{pull}}, LATERAL json_each(record)
GROUP BY key
