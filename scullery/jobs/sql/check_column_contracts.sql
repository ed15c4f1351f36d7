FROM {{misfits}}
