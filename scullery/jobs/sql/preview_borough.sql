SELECT src_ord, raw.boro AS raw_boro, boro
FROM {{cleaned}}
