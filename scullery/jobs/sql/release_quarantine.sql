WITH suggestions AS (
    SELECT quarantine_id, min(r.camis) AS suggested
    FROM {{payloads}} AS q
    JOIN stored_restaurants AS r
        ON r.dba = q.dba AND building = (payload ->> 'building') AND street = (payload ->> 'street') AND zipcode = (payload ->> 'zipcode')
    WHERE reject_reason = 'invalid_camis'
    GROUP BY quarantine_id
    HAVING count(*) = 1
), candidates AS (
    SELECT quarantine_id, coalesce(camis, suggested) AS camis, payload,
           TRY_CAST(regexp_extract(inspection_date,
                '^[\t-\r\x{85}\pZ]*(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?)[\t-\r\x{85}\pZ]*$', 1) AS TIMESTAMP) AS moment
    FROM {{payloads}} LEFT JOIN suggestions USING (quarantine_id)
), released AS (
    SELECT quarantine_id, payload ->> 'violation_code' AS violation_code,
           struct_pack(camis, inspection_date := moment::DATE, inspection_program := payload ->> 'inspection_program',
                       inspection_type := payload ->> 'inspection_type') AS grain
    FROM candidates
    WHERE camis IN (SELECT camis FROM stored_restaurants) AND json_type(payload) = 'OBJECT'
      AND moment BETWEEN TIMESTAMP '0001-01-01' AND TIMESTAMP '2026-09-02'
      AND (length(payload ->> 'violation_code') > 10 OR TRY_CAST((payload -> 'score')::VARCHAR AS DOUBLE) >= 9999.95) IS NOT TRUE
), citations AS (
    SELECT grain, count(*) AS cited
    FROM (
        SELECT struct_pack(camis, inspection_date, inspection_program, inspection_type) AS grain FROM stored_violations
        UNION ALL SELECT grain FROM released WHERE violation_code IS NOT NULL
    )
    GROUP BY grain
), known AS (
    SELECT DISTINCT struct_pack(camis, inspection_date, inspection_program, inspection_type) AS grain, true AS is_stored
    FROM stored_inspections
)
SELECT quarantine_id, r.grain IS NOT NULL AS released, unnest(r.grain), violation_code,
       r.grain IS NOT NULL AND is_stored IS NULL AND quarantine_id = min(quarantine_id) OVER (PARTITION BY r.grain) AS new_inspection,
       CASE WHEN r.grain IS NOT NULL THEN coalesce(cited, 0) END AS citations_after
FROM (SELECT quarantine_id FROM stored_quarantine)
LEFT JOIN released AS r USING (quarantine_id)
LEFT JOIN citations AS c ON r.grain IS NOT DISTINCT FROM c.grain
LEFT JOIN known AS k ON r.grain IS NOT DISTINCT FROM k.grain
