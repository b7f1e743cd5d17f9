-- Exact and implicit (same user and time) duplicate rows of the history log.
WITH by_row AS (SELECT count(*) AS n FROM app_events GROUP BY user_id, country_code, platform, first_ts, first_dt, event_ts, event_name, amount, asset, risk_level),
     by_user_time AS (SELECT count(*) AS n FROM app_events GROUP BY user_id, first_ts, first_dt, event_ts)
SELECT 'row' AS key_set, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_duplicated_groups FROM by_row
UNION ALL
SELECT 'user_time', CAST(coalesce(sum(n - 1), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM by_user_time
