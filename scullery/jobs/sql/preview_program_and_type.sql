SELECT src_ord, raw.inspection_type AS raw_inspection_type, inspection_program, inspection_type
FROM {{cleaned}}
