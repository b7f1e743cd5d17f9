-- The history log without deposit rows above the interpolated 99th percentile of amount.
WITH bound AS (SELECT quantile_cont(amount, 0.99) AS p99 FROM app_events WHERE amount IS NOT NULL),
clean AS (SELECT e.* FROM app_events e, bound b WHERE e.amount IS NULL OR e.amount <= b.p99)
SELECT * FROM clean
