-- DuckDB counts edits in bytes, so each pair's characters are first renamed to single bytes.
WITH pairs AS (
    SELECT a.camis AS camis_a, b.camis AS camis_b, a.dba AS dba_a, b.dba AS dba_b,
           array_to_string(list_distinct(string_split(a.dba || b.dba || ' ', '')), '') AS alphabet,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM stored_restaurants AS a JOIN stored_restaurants AS b USING (building, street, zipcode)
    WHERE a.camis < b.camis
)
SELECT camis_a, camis_b, dba_a, dba_b,
       levenshtein(translate(dba_a, alphabet, bytes), translate(dba_b, alphabet, bytes))::INT AS name_distance
FROM pairs
WHERE name_distance <= 2
