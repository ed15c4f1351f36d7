SELECT src_ord, raw.camis AS raw_camis, camis
FROM {{cleaned}}
