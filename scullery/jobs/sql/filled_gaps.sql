SELECT src_ord, load_date, camis, dba, zipcode FROM {{cleaned}} WHERE own_dba IS NULL OR own_zipcode IS NULL
