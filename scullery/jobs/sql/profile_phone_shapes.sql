SELECT regexp_replace(translate(phone, '012345678', '999999999'), '[A-Za-z]', 'a', 'g') AS shape, count(*) AS row_count
FROM raw_inspections
GROUP BY ALL
