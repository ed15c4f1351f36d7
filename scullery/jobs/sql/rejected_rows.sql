SELECT * EXCLUDE (fate), fate AS reject_reason FROM {{records}} WHERE fate <> 'kept'
