-- The first of each set of exact duplicates.
SELECT min(src_ord) AS src_ord, * EXCLUDE (src_ord, location, loaded_at), count(*) AS copies
FROM raw_inspections
GROUP BY ALL
