-- The snapshots in order.
SELECT load_date, row_number() OVER (ORDER BY load_date) AS snapshot_no, lead(load_date) OVER (ORDER BY load_date) AS next_date
FROM raw_inspections
GROUP BY load_date
