-- Each snapshot's inspections.
SELECT load_date, camis, inspection_date, inspection_program, inspection_type, src_ord,
       action, score, grade, grade_date, is_closed, is_uninspected
FROM {{records}}
WHERE fate = 'kept'
QUALIFY src_ord = min(src_ord) OVER (PARTITION BY load_date, camis, inspection_date, inspection_program, inspection_type)
