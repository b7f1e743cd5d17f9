-- Gaussian kernel density of reading hours per city on 200 points (Scott's bandwidth).
WITH dedup AS (
    SELECT row_no, city, puid, hours
    FROM (SELECT *, row_number() OVER (PARTITION BY puid ORDER BY row_no) AS rn FROM reader_hours)
    WHERE rn = 1
),
s AS (
    SELECT city, count(*) AS n, stddev_samp(hours) AS sd, min(hours) AS mn, max(hours) AS mx FROM dedup GROUP BY city
),
p AS (
    SELECT city, n, sd * pow(CAST(n AS DOUBLE), -0.2) AS h, CAST(k AS INTEGER) AS point,
           mn + k * ((mx - mn) / 199.0) AS x
    FROM s, range(0, 200) AS g(k)
    WHERE n >= 2 AND sd * pow(CAST(n AS DOUBLE), -0.2) > 0
)
SELECT p.city, p.point, p.x,
       sum(exp(-0.5 * ((p.x - d.hours) / p.h) * ((p.x - d.hours) / p.h))) / sqrt(2 * pi()) / (p.n * p.h) AS density
FROM p JOIN dedup d ON d.city = p.city
GROUP BY p.city, p.point, p.x, p.n, p.h
