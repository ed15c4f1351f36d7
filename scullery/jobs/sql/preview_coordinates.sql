SELECT src_ord, raw.latitude AS raw_latitude, raw.longitude AS raw_longitude, latitude, longitude
FROM {{cleaned}}
