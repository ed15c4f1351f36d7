SELECT load_date, column_name, count(*) FILTER (tidy = '') AS blank_rows,
       count(*) FILTER (tidy NOT IN ('', raw_value)) AS untidy_rows
FROM (SELECT *, trim(regexp_replace(raw_value, '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS tidy FROM {{raw_values}})
GROUP BY ALL
