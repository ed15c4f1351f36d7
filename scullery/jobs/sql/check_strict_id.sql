SELECT load_date, count(*) AS checked_rows, count(*) FILTER (coalesce(camis, '') = '') AS null_ids,
       count(*) FILTER (regexp_full_match(camis, '\d+')) AS digit_ids,
       checked_rows - digit_ids AS failing_ids, failing_ids = 0 AS passed
FROM {{trimmed}} SEMI JOIN {{originals}} USING (src_ord)
GROUP BY load_date
