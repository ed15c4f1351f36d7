WITH cards AS (
    SELECT camis, cuisine_description, count(inspection_id) AS inspections, count(*) FILTER (is_closed) AS closures,
           max(inspection_date) AS last_inspection_date,
           last(grade ORDER BY inspection_date, inspection_id) FILTER (grade IN ('A', 'B', 'C')) AS current_grade,
           round(sum(score * 10) / count(score)) / 10 AS avg_score
    FROM stored_restaurants LEFT JOIN (FROM stored_inspections WHERE inspection_date IS NOT NULL) USING (camis)
    GROUP BY ALL
)
SELECT *, CASE WHEN cuisine_description IS NOT NULL AND avg_score IS NOT NULL
               THEN rank() OVER (PARTITION BY cuisine_description ORDER BY avg_score DESC NULLS LAST) END AS cuisine_rank
FROM cards
