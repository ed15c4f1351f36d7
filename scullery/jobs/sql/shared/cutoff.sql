-- The earliest date that a merge looks at.
SELECT max(inspection_date) - 90 FROM stored_inspections
