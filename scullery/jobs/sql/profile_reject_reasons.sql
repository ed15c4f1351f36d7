SELECT load_date, fate AS reject_reason, count(*) AS row_count
FROM {{records}}
WHERE fate <> 'kept'
GROUP BY ALL
ORDER BY load_date, row_count DESC, reject_reason
