SELECT load_date, min(src_ord) AS first_src_ord, camis, inspection_date, inspection_program, inspection_type,
       count(*) AS row_count, count(DISTINCT [score + 0]) AS score_values,
       count(DISTINCT [grade]) AS grade_values, count(DISTINCT [action]) AS action_values
FROM {{records}}
WHERE fate = 'kept'
GROUP BY ALL
HAVING greatest(score_values, grade_values, action_values) > 1
