WITH landed AS (
    SELECT page_offset + generate_subscripts(records, 1) - 1 AS src_ord, fetch_id, unnest(records) AS record FROM {{pages}}
)
SELECT * EXCLUDE (record) FROM landed, LATERAL {{known_fields}}
