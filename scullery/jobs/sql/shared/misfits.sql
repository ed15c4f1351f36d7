WITH tested AS (
    SELECT batch_no, source, unnest([
        ('staged_restaurants', 'camis', 'not_null', camis IS NULL),
        ('staged_restaurants', 'camis', 'max_length', length(camis) > 12),
        ('staged_restaurants', 'boro', 'max_length', length(boro) > 20),
        ('staged_restaurants', 'building', 'max_length', length(building) > 50),
        ('staged_restaurants', 'zipcode', 'max_length', length(zipcode) > 5),
        ('staged_restaurants', 'phone', 'max_length', length(phone) > 12),
        ('staged_restaurants', 'latitude', 'precision', abs(latitude) >= 999.9999995 AND NOT isnan(latitude)),
        ('staged_restaurants', 'longitude', 'precision', abs(longitude) >= 999.9999995 AND NOT isnan(longitude)),
        ('staged_inspections', 'camis', 'not_null', camis IS NULL),
        ('staged_inspections', 'camis', 'max_length', length(camis) > 12),
        ('staged_inspections', 'score', 'precision', abs(score) >= 9999.95 AND NOT isnan(score)),
        ('staged_inspections', 'grade', 'max_length', length(grade) > 1),
        ('staged_inspections', 'is_uninspected', 'not_null', is_uninspected IS NULL),
        ('staged_violations', 'camis', 'not_null', camis IS NULL),
        ('staged_violations', 'camis', 'max_length', length(camis) > 12),
        ('staged_violations', 'violation_code', 'not_null', violation_code IS NULL),
        ('staged_violations', 'violation_code', 'max_length', length(violation_code) > 10),
        ('staged_violations', 'critical_flag', 'max_length', length(critical_flag) > 20)
    ]) AS test
    FROM {{staged}}
)
SELECT batch_no, test[1] AS table_name, test[2] AS column_name, test[3] AS rule_name,
       count(*) FILTER (source = test[1] AND test[4]) AS violations, violations = 0 AS passed
FROM tested
GROUP BY 1, 2, 3, 4
