WITH counted AS (
    SELECT cuisine_description, violation_code, count(*) AS n
    FROM stored_violations JOIN stored_restaurants USING (camis)
    WHERE is_critical AND cuisine_description IS NOT NULL
    GROUP BY ALL
)
SELECT cuisine_description, (row_number() OVER (PARTITION BY cuisine_description ORDER BY n DESC, violation_code))::INT AS code_rank,
       violation_code, n AS times_cited,
       (n / sum(n) OVER (PARTITION BY cuisine_description)) / (sum(n) OVER (PARTITION BY violation_code) / sum(n) OVER ()) AS lift
FROM counted
QUALIFY code_rank <= 3
