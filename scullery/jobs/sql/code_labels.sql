SELECT violation_code, min(violation_description) AS description FROM stored_violations GROUP BY ALL
