SELECT i.inspection_id, i.camis, i.inspection_date, i.score, i.grade, dba, boro, cuisine_description,
       count(violation_id) AS citations, count(*) FILTER (is_critical) AS critical_citations,
       list_sort(list_distinct(list(violation_code))) AS violation_codes
FROM stored_inspections AS i
LEFT JOIN stored_restaurants AS r ON r.camis = i.camis
LEFT JOIN stored_violations AS v
    ON (v.camis, v.inspection_date, v.inspection_program, v.inspection_type)
       IS NOT DISTINCT FROM (i.camis, i.inspection_date, i.inspection_program, i.inspection_type)
GROUP BY ALL
