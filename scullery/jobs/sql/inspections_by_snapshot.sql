FROM {{inspections}}
