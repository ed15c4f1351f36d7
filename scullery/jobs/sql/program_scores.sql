SELECT inspection_program, inspection_type, round(sum(score * 10) / count(score)) / 10 AS avg_score
FROM stored_inspections
GROUP BY ALL
