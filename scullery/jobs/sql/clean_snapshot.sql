SELECT * EXCLUDE (fate) FROM {{records}} WHERE fate = 'kept'
