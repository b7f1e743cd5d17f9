-- Values of the history log's category columns with row and user counts and time coverage.
WITH stacked AS (
    SELECT 'country_code' AS column_name, CAST(country_code AS VARCHAR) AS value, user_id, event_ts FROM app_events
    UNION ALL
    SELECT 'platform' AS column_name, CAST(platform AS VARCHAR) AS value, user_id, event_ts FROM app_events
    UNION ALL
    SELECT 'event_name' AS column_name, CAST(event_name AS VARCHAR) AS value, user_id, event_ts FROM app_events
    UNION ALL
    SELECT 'risk_level' AS column_name, CAST(risk_level AS VARCHAR) AS value, user_id, event_ts FROM app_events
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       min(event_ts) AS first_event, max(event_ts) AS last_event
FROM stacked GROUP BY column_name, value
UNION ALL
SELECT 'user_id', CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT), CAST(count(DISTINCT user_id) AS BIGINT),
       min(event_ts), max(event_ts)
FROM app_events
