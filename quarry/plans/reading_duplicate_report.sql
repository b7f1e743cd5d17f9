-- Duplicated activity rows by whole row (export index ignored) and by user key.
WITH by_row AS (SELECT count(*) AS n FROM reader_hours GROUP BY city, puid, hours),
     by_user AS (SELECT count(*) AS n FROM reader_hours GROUP BY puid)
SELECT 'row' AS key_set, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_duplicated_groups FROM by_row
UNION ALL
SELECT 'puid', CAST(coalesce(sum(n - 1), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM by_user
