SELECT inspection_id, camis, inspection_date, score, grade, cuisine_description
FROM {{described}}
WHERE score IS NOT NULL AND cuisine_description IS NOT NULL
