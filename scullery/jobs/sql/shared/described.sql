-- The stored inspections of known restaurants, with the restaurant's attributes.
SELECT * EXCLUDE (loaded_at), date_trunc('month', inspection_date)::DATE AS inspection_month,
       CASE WHEN grade IN ('A', 'B', 'C') THEN (grade = 'A')::INT END AS is_a
FROM stored_inspections JOIN stored_restaurants USING (camis)
