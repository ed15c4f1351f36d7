WITH graded AS {{follow_ups}}
SELECT a.camis, a.inspection_id, a.inspection_date, a.grade, b.inspection_date AS previous_date, b.grade AS previous_grade
FROM graded AS a JOIN graded AS b ON a.camis = b.camis AND a.place = b.place + 1
WHERE a.next_grade IS NULL AND a.grade > b.grade
