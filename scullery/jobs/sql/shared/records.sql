-- The distinct records with just their thirty cleaned fields and their fate.
SELECT src_ord, load_date, camis, dba, boro, building, street, zipcode, phone, cuisine_description,
       inspection_date, is_uninspected, inspection_program, inspection_type, action, is_closed, score, grade,
       grade_date, record_date, violation_code, violation_description, critical_flag, is_critical,
       latitude, longitude, council_district, community_board, census_tract, bin, bbl, nta, fate
FROM {{cleaned}}
WHERE fate <> 'duplicate'
