SELECT quarantine_id, count(r.camis) AS candidates, if(candidates = 1, min(r.camis), NULL) AS suggested_camis
FROM {{payloads}} AS q
LEFT JOIN stored_restaurants AS r
    ON r.dba = q.dba AND building = (payload ->> 'building') AND street = (payload ->> 'street') AND zipcode = (payload ->> 'zipcode')
WHERE reject_reason = 'invalid_camis'
GROUP BY quarantine_id
