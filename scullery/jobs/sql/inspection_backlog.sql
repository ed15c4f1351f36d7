WITH visited AS (
    SELECT camis, boro, zipcode, max(inspection_date) AS last_visit
    FROM stored_restaurants LEFT JOIN stored_inspections USING (camis)
    GROUP BY ALL
)
SELECT ['zipcode', 'boro', 'city'][1 + grouping(boro) + grouping(zipcode)] AS area_level, boro, zipcode,
       count(*) AS restaurants, count(*) - count(last_visit) AS never_inspected,
       count(*) FILTER (DATE '2025-03-01' - last_visit > 365) AS overdue
FROM visited
GROUP BY ROLLUP (boro, zipcode)
