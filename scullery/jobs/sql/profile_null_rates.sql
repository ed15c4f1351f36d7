WITH counted AS (
    SELECT load_date, count(*) AS row_count, count(COLUMNS(* EXCLUDE (src_ord, load_date, fate)))
    FROM {{records}}
    GROUP BY load_date
)
SELECT load_date, column_name, row_count, row_count - filled AS null_rows,
       round_even(1000 * null_rows / row_count, 0) / 10 AS pct_null
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (load_date, row_count)) INTO NAME column_name VALUE filled)
ORDER BY load_date, pct_null DESC, column_name
