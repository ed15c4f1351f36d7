SELECT * EXCLUDE (max_id) FROM {{reload}}
