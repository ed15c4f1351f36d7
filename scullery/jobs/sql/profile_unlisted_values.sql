SELECT column_name, raw_value, count(*) AS row_count
FROM {{raw_values}}
WHERE column_name = 'boro' AND raw_value NOT IN ('Manhattan', 'Bronx', 'Brooklyn', 'Queens', 'Staten Island')
   OR column_name = 'grade' AND raw_value NOT IN ('A', 'B', 'C', 'N', 'P', 'Z')
   OR column_name = 'critical_flag' AND raw_value NOT IN ('Critical', 'Not Critical', 'Not Applicable')
GROUP BY ALL
