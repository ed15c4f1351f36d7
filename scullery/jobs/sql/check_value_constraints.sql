FROM {{bad_values}}
