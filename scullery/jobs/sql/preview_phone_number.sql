SELECT src_ord, raw.phone AS raw_phone, phone
FROM {{cleaned}}
