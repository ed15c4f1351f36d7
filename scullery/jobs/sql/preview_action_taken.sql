SELECT src_ord, raw.action AS raw_action, action, is_closed
FROM {{cleaned}}
