SELECT src_ord, raw.cuisine_description AS raw_cuisine_description, cuisine_description
FROM {{cleaned}}
