SELECT inspection_id, violation_id, camis, i.inspection_date AS closed_on, v.inspection_date AS cited_on, violation_code
FROM stored_inspections AS i JOIN stored_violations AS v USING (camis)
WHERE is_closed AND is_critical AND closed_on - cited_on BETWEEN 0 AND 90
