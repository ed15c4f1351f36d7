SELECT inspection_id, camis, inspection_date, score, grade
FROM stored_inspections
ORDER BY inspection_date DESC NULLS LAST, inspection_id DESC
