SELECT score, TRY_CAST(score::VARCHAR AS DECIMAL(18, 1))::DOUBLE AS rounded, count(*) AS row_count
FROM staged_inspections
WHERE rounded <> score
GROUP BY score
