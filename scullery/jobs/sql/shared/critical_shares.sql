SELECT *, round(10000 * times_cited / (SELECT count_if(is_critical) FROM stored_violations)) / 100 AS pct_of_critical
FROM (
    SELECT violation_code, min(violation_description) AS description, count(*) AS times_cited
    FROM stored_violations WHERE is_critical GROUP BY ALL
)
