SELECT cuisine_description, count(*) AS inspections,
       quantile_cont(score::DOUBLE, 0.25) AS p25, quantile_cont(score::DOUBLE, 0.5) AS p50,
       quantile_cont(score::DOUBLE, 0.75) AS p75, quantile_cont(score::DOUBLE, 0.9) AS p90,
       round(1000 * count_if(score <= 13) / count(*)) / 10 AS pct_within_a,
       round(1000 * count_if(score > 13 AND score <= 16) / count(*)) / 10 AS pct_just_over
FROM {{described}}
WHERE score IS NOT NULL AND cuisine_description IS NOT NULL
GROUP BY cuisine_description
