WITH compared AS (
    SELECT date_trunc('month', coalesce(a.inspection_date, b.inspection_date))::DATE AS inspection_month,
           CASE WHEN b.camis IS NULL THEN 'stored' WHEN a.camis IS NULL THEN 'source'
                WHEN (a.action, a.score::DOUBLE, a.grade, a.grade_date) IS DISTINCT FROM (b.action, b.score, b.grade, b.grade_date)
                THEN 'differs' ELSE 'agrees' END AS verdict
    FROM stored_inspections AS a
    FULL JOIN {{daily_inspections}} AS b
        ON (a.camis, a.inspection_date, a.inspection_program, a.inspection_type)
           IS NOT DISTINCT FROM (b.camis, b.inspection_date, b.inspection_program, b.inspection_type)
)
SELECT inspection_month,
       count(*) FILTER (verdict = 'stored') AS only_stored, count(*) FILTER (verdict = 'source') AS only_source,
       count(*) FILTER (verdict = 'differs') AS differing, count(*) FILTER (verdict = 'agrees') AS agreeing
FROM compared
GROUP BY inspection_month
