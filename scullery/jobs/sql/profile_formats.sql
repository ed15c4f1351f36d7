WITH tested AS (
    SELECT *, CASE
        WHEN column_name = 'camis' THEN regexp_full_match(raw_value, '\d+')
        WHEN column_name = 'zipcode' THEN regexp_full_match(raw_value, '\d{5}')
        WHEN column_name NOT LIKE '%date' THEN regexp_full_match(raw_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        ELSE regexp_full_match(raw_value, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
             AND raw_value NOT LIKE '0000%' END AS fits
    FROM {{raw_values}}
    WHERE column_name IN ('camis', 'zipcode', 'score', 'latitude', 'longitude') OR column_name LIKE '%date'
)
SELECT load_date, column_name, count(raw_value) AS filled_rows, count(*) FILTER (fits) AS matching_rows
FROM tested
GROUP BY ALL
