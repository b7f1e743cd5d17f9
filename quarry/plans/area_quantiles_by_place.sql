-- Discrete 1st and 99th percentiles and interpolated median of flat area per place, all flats.
WITH ranked AS (
    SELECT city_id, total_area AS v,
           row_number() OVER (PARTITION BY city_id ORDER BY total_area) AS rn,
           count(*) OVER (PARTITION BY city_id) AS n
    FROM flats WHERE total_area IS NOT NULL
),
q AS (
    SELECT city_id,
           max(v) FILTER (WHERE rn = greatest(ceil(CAST(0.01 AS DECIMAL(18, 6)) * n), 1)) AS p01,
           max(v) FILTER (WHERE rn = greatest(ceil(CAST(0.99 AS DECIMAL(18, 6)) * n), 1)) AS p99
    FROM ranked GROUP BY city_id
),
m AS (SELECT city_id, quantile_cont(total_area, 0.5) AS median FROM flats WHERE total_area IS NOT NULL GROUP BY city_id),
g AS (SELECT city_id, count(total_area) AS n FROM flats GROUP BY city_id)
SELECT g.city_id, CAST(g.n AS BIGINT) AS n, q.p01, m.median, q.p99
FROM g
LEFT JOIN q ON q.city_id IS NOT DISTINCT FROM g.city_id
LEFT JOIN m ON m.city_id IS NOT DISTINCT FROM g.city_id
