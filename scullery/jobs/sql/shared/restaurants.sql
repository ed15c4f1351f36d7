-- Each snapshot's restaurants. Going through text rounds a double by its decimal digits.
SELECT load_date, camis, src_ord, dba, boro, building, street, zipcode, phone, cuisine_description,
       latitude::VARCHAR::DECIMAL(9, 6) AS latitude, longitude::VARCHAR::DECIMAL(9, 6) AS longitude
FROM {{records}}
WHERE fate = 'kept'
QUALIFY row_number() OVER (PARTITION BY load_date, camis ORDER BY inspection_date DESC NULLS LAST, src_ord DESC) = 1
