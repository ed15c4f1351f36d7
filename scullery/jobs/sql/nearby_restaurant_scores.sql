WITH located AS (
    SELECT camis, latitude::DECIMAL(18, 6) AS y, longitude::DECIMAL(18, 6) AS x,
           any_value(score ORDER BY inspection_date DESC, inspection_id DESC) FILTER (inspection_date IS NOT NULL) AS latest_score
    FROM stored_restaurants LEFT JOIN stored_inspections USING (camis)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
), neighbours AS (
    SELECT a.camis, count(*) AS n, avg(b.latest_score) AS neighbour_avg_score
    FROM located AS a JOIN located AS b ON b.y BETWEEN a.y - 0.001 AND a.y + 0.001
    WHERE a.camis <> b.camis AND ((a.y - b.y) * 1112000000)::BIGINT ** 2 + ((a.x - b.x) * 843000000)::BIGINT ** 2 <= 1e12
    GROUP BY a.camis
)
SELECT camis, latest_score, coalesce(n, 0) AS neighbours, neighbour_avg_score FROM located LEFT JOIN neighbours USING (camis)
