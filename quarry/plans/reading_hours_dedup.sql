-- One activity row per user: the one with the smallest export index.
SELECT row_no, city, puid, hours
FROM (SELECT *, row_number() OVER (PARTITION BY puid ORDER BY row_no) AS rn FROM reader_hours)
WHERE rn = 1
