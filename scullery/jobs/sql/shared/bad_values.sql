WITH tested AS (
    SELECT batch_no, row_ord,
           unnest(['score_non_negative', 'grade_valid', 'critical_flag_valid']) AS rule_name,
           unnest([score < 0, grade NOT IN ('A', 'B', 'C', 'N', 'P', 'Z'),
                   critical_flag NOT IN ('Critical', 'Not Critical', 'Not Applicable')]) AS fails
    FROM {{staged}}
    WHERE source <> 'staged_restaurants'
)
SELECT batch_no, rule_name, count(*) FILTER (fails) AS violations,
       min(row_ord) FILTER (fails) AS first_row_ord, violations = 0 AS passed
FROM tested
GROUP BY batch_no, rule_name
