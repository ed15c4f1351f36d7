FROM {{repeated_keys}}
