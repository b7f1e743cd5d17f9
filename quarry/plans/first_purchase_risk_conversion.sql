-- Second-deposit conversion by the risk level of each buyer's first purchase, cleaned history.
WITH bound AS (SELECT quantile_cont(amount, 0.99) AS p99 FROM app_events WHERE amount IS NOT NULL),
clean AS (SELECT e.* FROM app_events e, bound b WHERE e.amount IS NULL OR e.amount <= b.p99),
firsts AS (
    SELECT user_id, arg_min(risk_level, (event_ts, risk_level)) AS risk_level
    FROM clean WHERE event_name = 'asset_purchase' AND risk_level IS NOT NULL GROUP BY user_id
),
second AS (SELECT DISTINCT user_id FROM clean WHERE event_name = 'second_deposit')
SELECT f.risk_level, CAST(count(*) AS BIGINT) AS buyers, CAST(count(s.user_id) AS BIGINT) AS with_second_deposit,
       count(s.user_id) / count(*) AS conversion
FROM firsts f LEFT JOIN second s ON s.user_id = f.user_id
GROUP BY f.risk_level
