SELECT src_ord, raw.inspection_date AS raw_inspection_date, inspection_date, is_uninspected
FROM {{cleaned}}
