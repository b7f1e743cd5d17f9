-- Box-plot numbers for deposit amounts: quartiles, whiskers and counts beyond them.
WITH v AS (SELECT amount FROM app_events WHERE amount IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
             quantile_cont(amount, 0.75) AS q3 FROM v),
w AS (SELECT q.*, (SELECT min(amount) FROM v WHERE amount >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
                  (SELECT max(amount) FROM v WHERE amount <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker FROM q)
SELECT CAST(n AS BIGINT) AS n, q1, median, q3, lower_whisker, upper_whisker,
       CAST((SELECT count(*) FROM v WHERE amount < w.lower_whisker) AS BIGINT) AS below,
       CAST((SELECT count(*) FROM v WHERE amount > w.upper_whisker) AS BIGINT) AS above
FROM w
