SELECT camis, count(*) AS citations FROM stored_violations GROUP BY camis
