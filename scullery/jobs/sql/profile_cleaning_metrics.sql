SELECT load_date,
       count(*) FILTER (camis IS NULL AND regexp_matches(raw.camis, '[^\t-\r\x{85}\pZ]')) AS ids_nulled,
       count(*) - count(camis) AS ids_null,
       count(dba) - count(own_dba) AS names_filled,
       count(*) - count(dba) AS names_null,
       count(raw.boro) - count(boro) AS boros_nulled,
       count(raw.zipcode) - count(own_zipcode) AS zipcodes_nulled,
       count(*) - count(latitude) AS coordinates_nulled,
       count(*) - count(phone) AS phones_null,
       count(*) FILTER (is_uninspected) AS dates_uninspected,
       count(raw.inspection_date) - count(inspection_time) AS dates_unparseable,
       count(*) FILTER (inspection_date > load_date) AS dates_future,
       count(*) FILTER (is_closed) AS closures,
       count(*) FILTER (signed_score < 0) AS scores_negative,
       count(raw.grade) - count(grade) AS grades_nulled,
       count(raw.grade_date) - count(grade_date) AS grade_dates_failed,
       count(*) - count(raw.grade_date) AS grade_dates_missing,
       count(raw.record_date) - count(record_date) AS record_dates_failed,
       count(*) - count(raw.record_date) AS record_dates_missing
FROM {{cleaned}}
WHERE fate <> 'duplicate'
GROUP BY load_date
