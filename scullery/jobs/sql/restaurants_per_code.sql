SELECT violation_code, count(DISTINCT camis) AS restaurants FROM stored_violations GROUP BY ALL
