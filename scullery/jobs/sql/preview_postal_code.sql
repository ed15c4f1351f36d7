SELECT src_ord, raw.zipcode AS raw_zipcode, zipcode
FROM {{cleaned}}
