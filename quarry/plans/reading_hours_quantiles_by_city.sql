-- Exact interpolated percentiles of each user's first row, per city.
WITH u AS (SELECT * FROM reader_hours QUALIFY row_number() OVER (PARTITION BY puid ORDER BY row_no) = 1)
SELECT city, count(*) AS n, quantile_cont(hours, 0.05) AS p05, quantile_cont(hours, 0.5) AS p50,
       quantile_cont(hours, 0.95) AS p95, quantile_cont(hours, 0.99) AS p99
FROM u GROUP BY city
