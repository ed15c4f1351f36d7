SELECT src_ord, raw.grade_date AS raw_grade_date, raw.record_date AS raw_record_date, grade_date, record_date
FROM {{cleaned}}
