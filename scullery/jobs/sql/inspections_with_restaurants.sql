SELECT inspection_id, camis, inspection_date, score, grade, dba, boro
FROM stored_inspections LEFT JOIN stored_restaurants USING (camis)
