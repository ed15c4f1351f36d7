-- One row per raw row and text field, nulls included.
FROM (SELECT * EXCLUDE (src_ord, location, loaded_at) FROM raw_inspections)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
