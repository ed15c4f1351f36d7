-- The staged inspections in their stored types, without the time of the run.
SELECT batch_no, row_number() OVER (PARTITION BY batch_no ORDER BY row_ord) AS inspection_id, row_ord,
       camis, inspection_date::DATE AS inspection_date, inspection_program, inspection_type, action,
       TRY_CAST(staged.score::VARCHAR AS DECIMAL(5, 1)) AS score,
       coalesce(abs(staged.score) >= 9999.95 AND NOT isnan(staged.score), false) AS score_overflow,
       grade, grade_date::DATE AS grade_date, is_closed, coalesce(is_uninspected, false) AS is_uninspected
FROM staged_inspections AS staged
