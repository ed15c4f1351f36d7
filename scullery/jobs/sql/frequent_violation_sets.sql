WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY camis, inspection_date, inspection_program, inspection_type) AS basket,
           violation_code AS code
    FROM stored_violations
), singles AS (
    SELECT *, max(basket) OVER () AS total, count(*) OVER (PARTITION BY code) / total AS share FROM items
), pairs AS (
    SELECT basket, a.total, [a.code, b.code] AS codes, a.share * b.share AS chance
    FROM singles AS a JOIN singles AS b USING (basket) WHERE a.code < b.code
    QUALIFY count(*) OVER (PARTITION BY codes) >= greatest(5, a.total / 200)
), triples AS (
    SELECT basket, a.total, a.codes || [code] AS longer, chance * share AS chance
    FROM pairs AS a JOIN singles USING (basket) WHERE a.codes[-1] < code
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(5, a.total / 200)
), quadruples AS (
    SELECT basket, a.total, longer || [code], chance * share
    FROM triples AS a JOIN singles USING (basket) WHERE longer[-1] < code
)
SELECT codes[1] AS code_1, codes[2] AS code_2, codes[3] AS code_3, codes[4] AS code_4,
       count(*) AS baskets, baskets / total AS support, support / min(chance) AS lift
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY codes, total
HAVING baskets >= greatest(5, total / 200)
