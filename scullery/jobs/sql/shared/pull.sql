-- The records of the pull; none if it is incomplete.
WITH pages AS {{pages}},
wanted AS (
    SELECT DISTINCT page_offset FROM feed_pages
    WHERE page_offset <= ALL (SELECT page_offset FROM pages WHERE len(records) < page_limit)
)
SELECT page_offset + generate_subscripts(records, 1) - 1 AS src_ord, unnest(records) AS record
FROM pages SEMI JOIN wanted USING (page_offset)
WHERE NOT EXISTS (FROM wanted ANTI JOIN pages USING (page_offset))
