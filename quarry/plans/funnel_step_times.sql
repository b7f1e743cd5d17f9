-- Time that users of the cleaned history take from each onboarding step to the next.
WITH bound AS (SELECT quantile_cont(amount, 0.99) AS p99 FROM app_events WHERE amount IS NOT NULL),
clean AS (SELECT e.* FROM app_events e, bound b WHERE e.amount IS NULL OR e.amount <= b.p99),
steps AS (
    SELECT * FROM (VALUES (1, 'install / open_web'), (2, 'introduction'), (3, 'registration'), (4, 'main_page'),
                          (5, 'onboarding_complete'), (6, 'first_deposit'), (7, 'asset_purchase'), (8, 'second_deposit'))
             AS s(step_no, step)
),
reach AS (
    SELECT c.user_id, s.step_no, min(c.event_ts) AS at FROM clean c JOIN steps s ON s.step = c.event_name GROUP BY ALL
),
taken AS (
    SELECT b.step_no, CASE WHEN b.at >= a.at THEN date_diff('microsecond', a.at, b.at) / 3.6e9 END AS hours
    FROM reach b JOIN reach a ON a.user_id = b.user_id AND a.step_no = b.step_no - 1
)
SELECT CAST(s.step_no AS INTEGER) AS step_no, s.step, count(t.step_no) AS both_users, count(t.hours) AS in_order_users,
       quantile_cont(t.hours, 0.5) AS median_hours, quantile_cont(t.hours, 0.9) AS p90_hours,
       avg(CASE WHEN t.hours <= 168 THEN 1.0 WHEN t.hours > 168 THEN 0.0 END) AS within_week
FROM steps s LEFT JOIN taken t ON t.step_no = s.step_no
WHERE s.step_no > 1
GROUP BY s.step_no, s.step
