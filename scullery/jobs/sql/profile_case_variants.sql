SELECT upper(replace(dba, chr(223), 'SS')) AS dba, count(DISTINCT dba) AS spellings, count(*) AS row_count
FROM raw_inspections
GROUP BY 1
HAVING spellings > 1
