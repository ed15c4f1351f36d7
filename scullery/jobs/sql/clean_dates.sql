SELECT src_ord, inspection_date, is_uninspected, grade_date, record_date FROM {{cleaned}}
