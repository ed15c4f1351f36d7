-- The rows of all three staged tables.
SELECT 'staged_restaurants' AS source, * FROM staged_restaurants
UNION ALL BY NAME SELECT 'staged_inspections' AS source, * FROM staged_inspections
UNION ALL BY NAME SELECT 'staged_violations' AS source, * FROM staged_violations
