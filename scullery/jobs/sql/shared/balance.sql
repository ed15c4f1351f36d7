-- Where each snapshot's raw rows went.
SELECT load_date, count(*) AS raw_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate NOT IN ('duplicate', 'kept')) AS quarantined_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows,
       count(*) FILTER (raw.camis IS NULL) AS null_raw_ids
FROM {{cleaned}}
GROUP BY load_date
