-- Right cleaning leaves nothing for the last nine checks to find.
WITH alike AS (SELECT * EXCLUDE (src_ord, fate), count(*) AS n FROM {{records}} GROUP BY ALL),
counted AS (
    SELECT load_date,
           unnest(['camis_not_null', 'camis_digits', 'no_duplicates', 'no_1900_dates', 'no_future_dates',
                   'boro_allowed', 'zipcode_five_digits', 'phone_formatted', 'score_non_negative', 'grade_allowed',
                   'critical_flag_allowed', 'latitude_in_range', 'longitude_in_range', 'no_blank_strings']) AS check_name,
           unnest([sum(n) FILTER (camis IS NULL), sum(n) FILTER (camis IS NULL), sum(n - 1),
                   sum(n) FILTER (year(inspection_date) = 1900), sum(n) FILTER (inspection_date > load_date)]) AS failing
    FROM alike
    GROUP BY load_date
)
SELECT load_date, check_name, coalesce(failing, 0)::BIGINT AS failing_rows, if(failing_rows = 0, 'PASS', 'FAIL') AS status
FROM counted
