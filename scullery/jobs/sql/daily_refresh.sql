-- The pull takes the place of the raw table, with its other scalar fields in one more column.
WITH pull AS {{pull}},
scalars AS (
    SELECT src_ord, list((key, value::VARCHAR) ORDER BY key) AS entries
    FROM (FROM pull, LATERAL json_each(record) QUALIFY NOT bool_or(type IN ('OBJECT', 'ARRAY')) OVER (PARTITION BY key))
    WHERE type <> 'NULL' AND key <> 'location'
    GROUP BY src_ord
), raw_inspections AS (
    SELECT DATE '2026-09-02' AS load_date, NULL AS location, NULL AS loaded_at,
           to_json(entries)::VARCHAR AS other_fields, * EXCLUDE (record, entries)
    FROM pull LEFT JOIN scalars USING (src_ord), LATERAL {{known_fields}}
), built AS (
    SELECT unnest(['dim_restaurant', 'fct_inspection', 'fct_violation', 'quarantine']) AS table_name,
           unnest([restaurants, inspections, violations, quarantined]) AS rows_built, loadable
    FROM {{loadability}}
)
SELECT table_name, rows_built, if(loadable, rows_built, 0) AS rows_after, loadable AS published FROM built
