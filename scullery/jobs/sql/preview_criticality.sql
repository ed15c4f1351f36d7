SELECT src_ord, raw.critical_flag AS raw_critical_flag, critical_flag, is_critical
FROM {{cleaned}}
