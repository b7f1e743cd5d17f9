-- Summary statistics of reading hours per city after deduplication.
WITH dedup AS (
    SELECT row_no, city, puid, hours
    FROM (SELECT *, row_number() OVER (PARTITION BY puid ORDER BY row_no) AS rn FROM reader_hours)
    WHERE rn = 1
)
SELECT city, CAST(count(hours) AS BIGINT) AS n, avg(hours) AS mean, stddev_samp(hours) AS std, min(hours) AS min,
       quantile_cont(hours, 0.25) AS q25, quantile_cont(hours, 0.5) AS median, quantile_cont(hours, 0.75) AS q75,
       max(hours) AS max
FROM dedup GROUP BY city
