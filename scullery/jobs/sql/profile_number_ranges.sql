WITH readings AS (
    SELECT load_date, unnest(['score', 'latitude', 'longitude']) AS column_name,
           unnest([if(isfinite(x), x, NULL) FOR x IN [signed_score, latitude_number, longitude_number]]) AS number
    FROM {{cleaned}}
)
SELECT load_date, column_name, count(number) AS readable_rows, min(number) AS least, max(number) AS greatest
FROM readings
GROUP BY ALL
