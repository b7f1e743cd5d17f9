-- Listing rows that the report joins lose, per reason.
SELECT 'flat_without_advertisement' AS "check",
       CAST((SELECT count(*) FROM flats f WHERE NOT EXISTS (SELECT 1 FROM advertisement a WHERE a.id = f.id)) AS BIGINT) AS rows
UNION ALL
SELECT 'advertisement_without_flat',
       CAST((SELECT count(*) FROM advertisement a WHERE NOT EXISTS (SELECT 1 FROM flats f WHERE f.id = a.id)) AS BIGINT)
UNION ALL
SELECT 'unknown_type',
       CAST((SELECT count(*) FROM flats f WHERE NOT EXISTS (SELECT 1 FROM place_type p WHERE p.type_id = f.type_id)) AS BIGINT)
UNION ALL
SELECT 'unknown_city',
       CAST((SELECT count(*) FROM flats f WHERE f.city_id IS NULL OR NOT EXISTS (SELECT 1 FROM city c WHERE c.city_id = f.city_id)) AS BIGINT)
UNION ALL
SELECT 'null_city_name',
       CAST((SELECT count(*) FROM flats f JOIN city c ON c.city_id = f.city_id WHERE c.city IS NULL) AS BIGINT)
