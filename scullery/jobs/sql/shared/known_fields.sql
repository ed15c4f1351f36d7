-- The known fields of the JSON object in the column record.
SELECT record ->> 'camis' AS camis,
       record ->> 'dba' AS dba,
       record ->> 'boro' AS boro,
       record ->> 'building' AS building,
       record ->> 'street' AS street,
       record ->> 'zipcode' AS zipcode,
       record ->> 'phone' AS phone,
       record ->> 'cuisine_description' AS cuisine_description,
       record ->> 'inspection_date' AS inspection_date,
       record ->> 'inspection_type' AS inspection_type,
       record ->> 'action' AS action,
       record ->> 'score' AS score,
       record ->> 'grade' AS grade,
       record ->> 'grade_date' AS grade_date,
       record ->> 'record_date' AS record_date,
       record ->> 'violation_code' AS violation_code,
       record ->> 'violation_description' AS violation_description,
       record ->> 'critical_flag' AS critical_flag,
       record ->> 'latitude' AS latitude,
       record ->> 'longitude' AS longitude,
       record ->> 'council_district' AS council_district,
       record ->> 'community_board' AS community_board,
       record ->> 'census_tract' AS census_tract,
       record ->> 'bin' AS bin,
       record ->> 'bbl' AS bbl,
       record ->> 'nta' AS nta
