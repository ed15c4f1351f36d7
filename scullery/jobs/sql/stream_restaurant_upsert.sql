SELECT camis, load_date, src_ord, own_dba AS dba, boro, building, street, own_zipcode AS zipcode, phone, cuisine_description
FROM {{cleaned}}
WHERE camis IS NOT NULL AND inspection_time <= load_date
QUALIFY row_number() OVER (PARTITION BY camis ORDER BY load_date DESC, inspection_date DESC NULLS LAST, src_ord DESC) = 1
