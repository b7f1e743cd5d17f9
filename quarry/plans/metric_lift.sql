-- Test against control for ARPU, ARPPU and the two step conversions: absolute and relative change.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
arms AS (SELECT DISTINCT "group" AS arm FROM x),
arpu AS (
    SELECT 'arpu' AS metric, "group" AS arm, coalesce(sum(amount), 0) / count(DISTINCT user_id) AS value
    FROM x GROUP BY "group"
),
payers AS (SELECT DISTINCT user_id FROM x WHERE event_name = 'first_deposit'),
payer_totals AS (
    SELECT "group" AS arm, user_id, coalesce(sum(amount), 0) AS total FROM x
    WHERE user_id IN (SELECT user_id FROM payers) GROUP BY "group", user_id
),
arppu AS (SELECT 'arppu' AS metric, arm, avg(total) AS value FROM payer_totals GROUP BY arm),
pairs AS (
    SELECT * FROM (VALUES ('registration', 'first_deposit', 'registration_to_first_deposit'),
                          ('first_deposit', 'second_deposit', 'first_to_second_deposit')) AS p(base_event, goal_event, metric)
),
arm_users AS (SELECT DISTINCT "group" AS arm, user_id, event_name FROM x),
anywhere AS (SELECT DISTINCT user_id, event_name FROM x),
base AS (
    SELECT p.metric, b.arm, count(*) AS base_users
    FROM pairs p JOIN arm_users b ON b.event_name = p.base_event GROUP BY ALL
),
converted AS (
    SELECT p.metric, g.arm, count(*) AS converted
    FROM pairs p JOIN arm_users g ON g.event_name = p.goal_event
    WHERE EXISTS (SELECT 1 FROM anywhere a WHERE a.user_id = g.user_id AND a.event_name = p.base_event)
    GROUP BY ALL
),
conversion AS (
    SELECT p.metric, a.arm,
           CAST(coalesce(v.converted, 0) AS DOUBLE) / nullif(coalesce(b.base_users, 0), 0) AS value
    FROM pairs p CROSS JOIN arms a
    LEFT JOIN base b ON b.metric = p.metric AND b.arm = a.arm
    LEFT JOIN converted v ON v.metric = p.metric AND v.arm = a.arm
),
vals AS (SELECT * FROM arpu UNION ALL SELECT * FROM arppu UNION ALL SELECT * FROM conversion),
wide AS (
    SELECT metric,
           CAST(max(value) FILTER (WHERE arm = 'control') AS DOUBLE) AS control,
           CAST(max(value) FILTER (WHERE arm = 'test') AS DOUBLE) AS test
    FROM vals GROUP BY metric
)
SELECT metric, control, test, test - control AS abs_lift,
       CASE WHEN control <> 0 THEN 100.0 * (test - control) / control END AS rel_lift_pct
FROM wide
