-- The last good response for each offset.
WITH parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN from_json(body, '["JSON"]') END AS records
    FROM feed_pages
)
SELECT fetch_id, page_offset, page_limit, records
FROM parsed
WHERE len(records) = len([r FOR r IN records IF json_type(r) = 'OBJECT'])
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY page_offset)
