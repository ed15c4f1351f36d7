SELECT inspection_id, camis, inspection_date, score, grade
FROM stored_inspections
WHERE score IS NOT NULL
ORDER BY score DESC, inspection_id LIMIT 100
