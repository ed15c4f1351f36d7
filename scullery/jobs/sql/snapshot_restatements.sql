WITH calendar AS {{calendar}},
facts AS (
    SELECT *, {'camis': camis, 'inspection_date': inspection_date,
               'inspection_program': inspection_program, 'inspection_type': inspection_type} AS grain
    FROM {{inspections}} JOIN calendar USING (load_date)
)
SELECT coalesce(b.load_date, a.next_date) AS load_date, unnest(coalesce(b.grain, a.grain)),
       CASE WHEN a.camis IS NULL THEN 'added' WHEN b.camis IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       a.score AS old_score, b.score AS new_score, a.grade AS old_grade, b.grade AS new_grade,
       a.action AS old_action, b.action AS new_action
FROM (FROM facts WHERE next_date IS NOT NULL) AS a
FULL JOIN (FROM facts WHERE snapshot_no > 1) AS b ON a.next_date = b.load_date AND a.grain IS NOT DISTINCT FROM b.grain
WHERE (a.camis, a.score, a.grade, a.action) IS DISTINCT FROM (b.camis, b.score, b.grade, b.action)
