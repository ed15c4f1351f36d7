SELECT src_ord, load_date, camis, dba, phone, cuisine_description FROM {{cleaned}}
