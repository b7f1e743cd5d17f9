-- Reach of the eight steps per arm, absent steps at 0, rates from the first and previous step.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
steps AS (
    SELECT * FROM (VALUES (1, 'install / open_web'), (2, 'introduction'), (3, 'registration'), (4, 'main_page'),
                          (5, 'onboarding_complete'), (6, 'first_deposit'), (7, 'asset_purchase'), (8, 'second_deposit'))
             AS s(step_no, step)
),
arms AS (SELECT DISTINCT "group" AS arm FROM x),
reach AS (SELECT "group" AS arm, event_name AS step, count(DISTINCT user_id) AS users FROM x GROUP BY ALL),
c AS (SELECT a.arm, s.step_no, s.step, coalesce(r.users, 0) AS users
      FROM arms a CROSS JOIN steps s LEFT JOIN reach r ON r.arm = a.arm AND r.step = s.step)
SELECT c.arm, CAST(c.step_no AS INTEGER) AS step_no, c.step, CAST(c.users AS BIGINT) AS users,
       100.0 * c.users / nullif(f.users, 0) AS pct_of_first,
       CASE WHEN c.step_no > 1 THEN 100.0 * c.users / nullif(p.users, 0) END AS pct_of_previous
FROM c
JOIN c AS f ON f.arm = c.arm AND f.step_no = 1
LEFT JOIN c AS p ON p.arm = c.arm AND p.step_no = c.step_no - 1
