SELECT load_date, count(*) AS row_count, count(location) AS located_rows,
       min(src_ord) AS first_src_ord, max(src_ord) AS last_src_ord, load_date = {{latest_date}} AS is_latest
FROM raw_inspections
GROUP BY load_date
