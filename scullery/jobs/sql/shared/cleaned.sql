-- Every raw row cleaned and filled, with its fate. DuckDB maps one letter to one capital, so the
-- sharp s is spelled out first.
WITH squished AS (
    SELECT * EXCLUDE (dba, building, street, cuisine_description, action, violation_code, violation_description),
           nullif(regexp_replace(COLUMNS('^(dba|building|street|cuisine_description|action|violation_.*)$'),
                                 '[\t-\r\x{85}\pZ]+', ' ', 'g'), '')
    FROM {{trimmed}}
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(COLUMNS('^(score|latitude|longitude)$'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(COLUMNS('^(score|latitude|longitude)$') AS DOUBLE) END AS "\1_number",
           CASE WHEN regexp_full_match(COLUMNS('^(inspection|grade|record)_date$'),
                                       '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
                     AND COLUMNS('^(inspection|grade|record)_date$') NOT LIKE '0000%'
                THEN TRY_CAST(COLUMNS('^(inspection|grade|record)_date$') AS TIMESTAMP) END AS "\1_time",
           nullif(strpos(raw.inspection_type, ' / '), 0) AS cut
    FROM squished
), repaired AS (
    SELECT src_ord, load_date, raw,
           CASE WHEN isfinite(score_number) THEN score_number END AS signed_score,
           CASE WHEN regexp_full_match(camis, '\d+') THEN camis END AS camis,
           upper(replace(dba, chr(223), 'SS')) AS own_dba,
           CASE WHEN boro IN ('Manhattan', 'Bronx', 'Brooklyn', 'Queens', 'Staten Island') THEN boro END AS boro,
           upper(replace(building, chr(223), 'SS')) AS building,
           upper(replace(street, chr(223), 'SS')) AS street,
           CASE WHEN regexp_full_match(zipcode, '\d{5}') THEN zipcode END AS own_zipcode,
           CASE WHEN regexp_full_match(phone, '(\D*\d){10}\D*')
                THEN regexp_replace(regexp_replace(phone, '\D', '', 'g'), '(...)(...)', '\1-\2-') END AS phone,
           cuisine_description,
           nullif(inspection_time, TIMESTAMP '1900-01-01') AS inspection_date,
           inspection_time IS NOT DISTINCT FROM TIMESTAMP '1900-01-01' AS is_uninspected,
           nullif(regexp_replace(coalesce(left(raw.inspection_type, cut - 1), raw.inspection_type),
                                 '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '') AS inspection_program,
           nullif(regexp_replace(substr(raw.inspection_type, cut + 3),
                                 '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '') AS inspection_type,
           action,
           coalesce(action ILIKE '%closed by dohmh%', false) AS is_closed,
           CASE WHEN signed_score >= 0 THEN signed_score END AS score,
           CASE WHEN upper(grade) IN ('A', 'B', 'C', 'N', 'P', 'Z') THEN upper(grade) END AS grade,
           grade_time AS grade_date,
           record_time AS record_date,
           violation_code,
           violation_description,
           CASE WHEN critical_flag IN ('Critical', 'Not Critical', 'Not Applicable') THEN critical_flag END AS critical_flag,
           CASE critical_flag WHEN 'Critical' THEN true WHEN 'Not Critical' THEN false END AS is_critical,
           CASE WHEN latitude_number BETWEEN 40.4 AND 41.0 AND longitude_number BETWEEN -74.3 AND -73.6
                THEN COLUMNS('^(latitude|longitude)_number$') END AS "\1",
           nullif(nullif(regexp_replace(COLUMNS('^(council_district|community_board|census_tract|bin|bbl|nta)$'),
                                        '\.0$', ''), ''), '0'),
           latitude_number, longitude_number, inspection_time
    FROM parsed
)
SELECT *,
       coalesce(own_dba, CASE WHEN camis IS NOT NULL THEN arg_min(own_dba, src_ord) OVER restaurant END) AS dba,
       coalesce(own_zipcode, CASE WHEN camis IS NOT NULL THEN arg_min(own_zipcode, src_ord) OVER restaurant END) AS zipcode,
       CASE WHEN src_ord NOT IN (SELECT src_ord FROM {{originals}}) THEN 'duplicate'
            WHEN camis IS NULL THEN 'invalid_camis'
            WHEN inspection_time IS NULL THEN 'invalid_inspection_date'
            WHEN inspection_time > load_date THEN 'future_inspection_date'
            ELSE 'kept' END AS fate
FROM repaired
WINDOW restaurant AS (PARTITION BY load_date, camis)
