-- Mean and standard deviation of per-user deposit totals over all users of the cleaned history.
WITH bound AS (SELECT quantile_cont(amount, 0.99) AS p99 FROM app_events WHERE amount IS NOT NULL),
clean AS (SELECT e.* FROM app_events e, bound b WHERE e.amount IS NULL OR e.amount <= b.p99),
totals AS (
    SELECT user_id, coalesce(sum(amount) FILTER (WHERE event_name IN ('first_deposit', 'second_deposit')), 0) AS total
    FROM clean GROUP BY user_id
)
SELECT CAST(count(*) AS BIGINT) AS users, avg(total) AS mean, stddev_samp(total) AS std FROM totals
