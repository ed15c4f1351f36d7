WITH spells AS (
    SELECT *, place - max(if(grade = 'A', place, 0)) OVER (PARTITION BY camis ORDER BY place) AS since_a
    FROM {{follow_ups}}
)
SELECT camis, dba, boro, count(*) FILTER (grade = 'C' AND next_grade <> 'A') AS failed_recoveries,
       max(inspection_date) FILTER (grade = 'C' AND next_grade <> 'A') AS last_failed_date,
       arg_max(grade, place) AS current_grade, max(since_a) AS longest_non_a_run
FROM spells LEFT JOIN stored_restaurants USING (camis)
GROUP BY ALL
HAVING failed_recoveries > 0
