SELECT cuisine_description, count(DISTINCT camis) AS restaurants, count(score) AS inspections,
       round(sum(score * 10) / count(score)) / 10 AS avg_score, round(1000 * sum(is_a) / count(is_a)) / 10 AS pct_a
FROM {{described}}
WHERE score IS NOT NULL
GROUP BY cuisine_description
HAVING cuisine_description IS NOT NULL AND restaurants >= 50
