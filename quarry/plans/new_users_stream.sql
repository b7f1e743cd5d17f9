-- Distinct new users per first-seen date over the raw event log.
SELECT first_dt, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM app_events WHERE first_dt IS NOT NULL GROUP BY first_dt
