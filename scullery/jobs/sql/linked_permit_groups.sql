WITH RECURSIVE links AS (
    SELECT a.camis AS a, b.camis AS b FROM stored_restaurants AS a JOIN stored_restaurants AS b USING (phone)
    UNION
    SELECT a.camis, b.camis FROM stored_restaurants AS a JOIN stored_restaurants AS b USING (building, street, zipcode)
), reach(camis, other) AS (
    SELECT camis, camis FROM stored_restaurants UNION SELECT camis, b FROM reach JOIN links ON a = other
)
SELECT camis, min(other) AS group_camis, count(*) AS group_size FROM reach GROUP BY camis
