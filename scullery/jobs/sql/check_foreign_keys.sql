FROM {{orphans}}
