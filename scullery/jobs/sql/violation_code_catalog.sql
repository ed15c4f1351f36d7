SELECT violation_code, count(*) AS citations, count(*) FILTER (is_critical) AS critical_citations,
       count(*) FILTER (NOT is_critical) AS non_critical_citations, count(DISTINCT violation_description) AS wordings,
       min(inspection_date) AS first_cited, max(inspection_date) AS last_cited,
       any_value(violation_description ORDER BY inspection_date DESC NULLS LAST, violation_id DESC) AS current_description
FROM stored_violations
GROUP BY violation_code
