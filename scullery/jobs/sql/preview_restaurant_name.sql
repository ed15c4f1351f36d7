SELECT src_ord, raw.dba AS raw_dba, dba
FROM {{cleaned}}
