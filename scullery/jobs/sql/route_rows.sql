SELECT src_ord, load_date, fate FROM {{cleaned}}
