-- The latest snapshot's inspections at the warehouse's grain and precision.
SELECT camis, inspection_date::DATE AS inspection_date, inspection_program, inspection_type, src_ord, action,
       coalesce(TRY_CAST(score::VARCHAR AS DECIMAL(18, 1))::DOUBLE, score) AS score,
       grade, grade_date::DATE AS grade_date, is_closed, is_uninspected
FROM {{inspections}} AS timed
WHERE load_date = {{latest_date}}
QUALIFY src_ord = min(src_ord) OVER (PARTITION BY camis, timed.inspection_date::DATE, inspection_program, inspection_type)
