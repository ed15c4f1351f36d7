FROM {{cuisine_scores}}
ORDER BY avg_score DESC, cuisine_description LIMIT 15
