-- The dated inspections with a letter grade, each with its place in its restaurant's order and its successor.
WITH placed AS (
    SELECT inspection_id, camis, inspection_date, grade,
           row_number() OVER (PARTITION BY camis ORDER BY inspection_date, inspection_id) AS place
    FROM stored_inspections
    WHERE inspection_date IS NOT NULL AND grade IN ('A', 'B', 'C')
)
SELECT a.*, b.grade AS next_grade, b.inspection_date AS next_date
FROM placed AS a LEFT JOIN placed AS b ON a.camis = b.camis AND a.place + 1 = b.place
