WITH RECURSIVE cells AS (
    SELECT floor(latitude * 500)::BIGINT AS cell_y, floor(longitude * 500)::BIGINT AS cell_x,
           count(*) AS inspections, sum(score) AS points
    FROM {{described}}
    WHERE score IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
), hot AS (
    SELECT *, [cell_y, cell_x] AS cell FROM cells
    QUALIFY inspections >= 3 AND points * sum(inspections) OVER () > sum(points) OVER () * inspections
), touching AS (
    FROM (SELECT cell AS a, unnest([[cell_y + step // 3 - 1, cell_x + step % 3 - 1] FOR step IN range(9)]) AS b FROM hot)
    WHERE b IN (SELECT cell FROM hot)
), reach(cell, other) AS (
    SELECT cell, cell FROM hot UNION SELECT cell, b FROM reach JOIN touching ON a = other
)
SELECT cell_y, cell_x, inspections, points / inspections AS avg_score,
       min(other)[1] AS hotspot_y, min(other)[2] AS hotspot_x, count(*) AS hotspot_cells
FROM hot JOIN reach USING (cell)
GROUP BY ALL
