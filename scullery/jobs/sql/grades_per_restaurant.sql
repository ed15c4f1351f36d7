SELECT camis, A AS grade_a, B AS grade_b, C AS grade_c, A + B + C AS graded_inspections
FROM (PIVOT stored_inspections ON grade IN ('A', 'B', 'C') USING count(*) GROUP BY camis)
