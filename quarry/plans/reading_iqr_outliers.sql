-- Tukey fences per city, clamped to the observed range, and the users above the upper fence.
WITH dedup AS (
    SELECT row_no, city, puid, hours
    FROM (SELECT *, row_number() OVER (PARTITION BY puid ORDER BY row_no) AS rn FROM reader_hours)
    WHERE rn = 1
),
f AS (
    SELECT city, count(*) AS n, quantile_cont(hours, 0.25) AS q1, quantile_cont(hours, 0.75) AS q3,
           min(hours) AS lo_obs, max(hours) AS hi_obs
    FROM dedup GROUP BY city
),
g AS (
    SELECT city, n, q1, q3, q3 - q1 AS iqr, greatest(q1 - 1.5 * (q3 - q1), lo_obs) AS low,
           least(q3 + 1.5 * (q3 - q1), hi_obs) AS high
    FROM f
)
SELECT g.city, CAST(g.n AS BIGINT) AS n, g.q1, g.q3, g.iqr, g.low, g.high,
       CAST(count(d.hours) FILTER (WHERE d.hours > g.high) AS BIGINT) AS outliers,
       round(100.0 * count(d.hours) FILTER (WHERE d.hours > g.high) / g.n, 2) AS share_pct
FROM g JOIN dedup d ON d.city = g.city
GROUP BY g.city, g.n, g.q1, g.q3, g.iqr, g.low, g.high
