SELECT * EXCLUDE (null_raw_ids), raw_rows = duplicate_rows + quarantined_rows + kept_rows AS balanced FROM {{balance}}
