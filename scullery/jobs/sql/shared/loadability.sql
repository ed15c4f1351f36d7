-- Per snapshot, the size of its tables and what would make the warehouse refuse them.
WITH tallies AS (
    SELECT load_date, true AS restaurants, length(camis) > 12 AS overlong_ids, length(building) > 50 AS overlong_buildings
    FROM {{restaurants}}
    UNION ALL BY NAME
    SELECT load_date, true AS inspections, score >= 9999.95 AS oversize_scores,
           row_number() OVER (PARTITION BY load_date, camis, inspection_date::DATE, inspection_program, inspection_type) > 1
               AS clashing_inspections
    FROM {{inspections}}
    UNION ALL BY NAME
    SELECT load_date, true AS violations, length(violation_code) > 10 AS overlong_codes FROM {{violations}}
    UNION ALL BY NAME
    SELECT load_date, fate <> 'kept' AS quarantined FROM {{records}}
)
SELECT load_date, restaurants, inspections, violations, quarantined,
       overlong_ids, overlong_buildings, overlong_codes, oversize_scores, clashing_inspections,
       overlong_ids + overlong_buildings + overlong_codes + oversize_scores + clashing_inspections = 0 AS loadable
FROM (SELECT load_date, count(nullif(COLUMNS(* EXCLUDE (load_date)), false)) FROM tallies GROUP BY load_date)
