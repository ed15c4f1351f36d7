SELECT src_ord, load_date, camis, boro, building, street, zipcode FROM {{cleaned}}
