SELECT inspection_program, inspection_type,
       round(1000 * count_if(grade = 'A') / nullif(count_if(grade IN ('A', 'B', 'C')), 0)) / 10 AS pct_a
FROM stored_inspections
GROUP BY ALL
