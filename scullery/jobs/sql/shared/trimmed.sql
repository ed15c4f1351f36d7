-- Every raw row with its text fields trimmed, and as it arrived in the struct raw.
SELECT src_ord, load_date, raw,
       regexp_replace(COLUMNS(* EXCLUDE (src_ord, load_date, location, loaded_at)),
                      '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
FROM raw_inspections AS raw
