-- New users per first-seen date, overall and by country and platform, in the cleaned history.
WITH bound AS (SELECT quantile_cont(amount, 0.99) AS p99 FROM app_events WHERE amount IS NOT NULL),
clean AS (SELECT e.* FROM app_events e, bound b WHERE e.amount IS NULL OR e.amount <= b.p99),
stacked AS (
    SELECT first_dt, 'all' AS dimension, 'all' AS value, user_id FROM clean
    UNION ALL SELECT first_dt, 'country_code', country_code, user_id FROM clean
    UNION ALL SELECT first_dt, 'platform', platform, user_id FROM clean
)
SELECT first_dt, dimension, value, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM stacked WHERE value IS NOT NULL AND first_dt IS NOT NULL
GROUP BY first_dt, dimension, value
