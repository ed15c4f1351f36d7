FROM {{restaurants}}
