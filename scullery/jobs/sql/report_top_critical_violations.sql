FROM {{critical_shares}}
ORDER BY times_cited DESC, violation_code LIMIT 10
