SELECT * EXCLUDE (load_date, src_ord) FROM {{restaurants}} WHERE load_date = {{latest_date}}
