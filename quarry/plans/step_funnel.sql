-- Reach of the eight onboarding steps in the cleaned history, with rates from the first and previous step.
WITH bound AS (SELECT quantile_cont(amount, 0.99) AS p99 FROM app_events WHERE amount IS NOT NULL),
clean AS (SELECT e.* FROM app_events e, bound b WHERE e.amount IS NULL OR e.amount <= b.p99),
steps AS (
    SELECT * FROM (VALUES (1, 'install / open_web'), (2, 'introduction'), (3, 'registration'), (4, 'main_page'),
                          (5, 'onboarding_complete'), (6, 'first_deposit'), (7, 'asset_purchase'), (8, 'second_deposit'))
             AS s(step_no, step)
),
reach AS (SELECT event_name AS step, count(DISTINCT user_id) AS users FROM clean GROUP BY event_name),
c AS (SELECT s.step_no, s.step, r.users FROM steps s LEFT JOIN reach r ON r.step = s.step)
SELECT CAST(c.step_no AS INTEGER) AS step_no, c.step, CAST(c.users AS BIGINT) AS users,
       round_even(100.0 * c.users / nullif(f.users, 0), 1) AS pct_of_first,
       CASE WHEN c.step_no > 1 THEN round_even(100.0 * c.users / nullif(p.users, 0), 1) END AS pct_of_previous
FROM c
LEFT JOIN c AS f ON f.step_no = 1
LEFT JOIN c AS p ON p.step_no = c.step_no - 1
ORDER BY c.step_no
