WITH tested AS (
    SELECT batch_no, source, camis, unnest(['staged_inspections', 'staged_violations']) AS table_name,
           camis IS NOT NULL AND known IS NULL AS orphan
    FROM {{staged}}
    LEFT JOIN (SELECT DISTINCT batch_no, camis, true AS known FROM staged_restaurants) USING (batch_no, camis)
)
SELECT batch_no, table_name, count(*) FILTER (source = table_name) AS checked_rows,
       count(*) FILTER (source = table_name AND orphan) AS violations,
       count(DISTINCT camis) FILTER (source = table_name AND orphan) AS missing_ids, violations = 0 AS passed
FROM tested
GROUP BY batch_no, table_name
