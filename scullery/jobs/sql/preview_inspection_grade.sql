SELECT src_ord, raw.grade AS raw_grade, grade
FROM {{cleaned}}
