SELECT inspection_program, inspection_type, count(*) AS row_count FROM {{cleaned}} GROUP BY ALL
