-- Summary statistics of deposit amounts with tail percentiles.
SELECT CAST(count(amount) AS BIGINT) AS n, avg(amount) AS mean, stddev_samp(amount) AS std, min(amount) AS min,
       quantile_cont(amount, 0.05) AS p05, quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.95) AS p95,
       quantile_cont(amount, 0.99) AS p99, max(amount) AS max
FROM app_events
