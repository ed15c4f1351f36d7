SELECT date_trunc('week', inspection_date)::DATE AS week_start, boro, count(*) AS inspections,
       count(*) FILTER (is_closed) AS closures, avg(score) AS avg_score
FROM stored_inspections LEFT JOIN stored_restaurants USING (camis)
WHERE inspection_date IS NOT NULL
GROUP BY ALL
