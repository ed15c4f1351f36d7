SELECT max(load_date) FROM raw_inspections
