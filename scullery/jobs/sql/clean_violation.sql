SELECT src_ord, violation_code, violation_description, critical_flag, is_critical FROM {{cleaned}}
