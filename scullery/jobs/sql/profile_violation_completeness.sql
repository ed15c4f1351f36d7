SELECT load_date,
       count(*) FILTER (violation_code IS NULL AND violation_description IS NULL) AS neither_rows,
       count(violation_code) FILTER (violation_description IS NULL) AS code_only_rows,
       count(violation_description) FILTER (violation_code IS NULL) AS description_only_rows,
       count(violation_code || violation_description) AS both_rows
FROM {{records}}
GROUP BY load_date
