-- Pooled z-test per conversion that control converts less than test, lower tail.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
pairs AS (SELECT * FROM (VALUES ('registration', 'first_deposit'), ('first_deposit', 'second_deposit')) AS p(base_event, goal_event)),
arm_users AS (SELECT DISTINCT "group" AS arm, user_id, event_name FROM x),
anywhere AS (SELECT DISTINCT user_id, event_name FROM x),
conv AS (
    SELECT p.base_event, p.goal_event, b.arm, count(*) AS base_users,
           count(*) FILTER (WHERE 1 = 0) AS unused
    FROM pairs p JOIN arm_users b ON b.event_name = p.base_event
    GROUP BY ALL
),
converted AS (
    SELECT p.base_event, p.goal_event, g.arm, count(*) AS converted
    FROM pairs p JOIN arm_users g ON g.event_name = p.goal_event
    WHERE EXISTS (SELECT 1 FROM anywhere a WHERE a.user_id = g.user_id AND a.event_name = p.base_event)
    GROUP BY ALL
),
arms AS (SELECT DISTINCT "group" AS arm FROM x),
rates AS (
    SELECT p.base_event, p.goal_event, a.arm, coalesce(c.base_users, 0) AS base_users, coalesce(v.converted, 0) AS converted
    FROM pairs p CROSS JOIN arms a
    LEFT JOIN conv c ON c.base_event = p.base_event AND c.goal_event = p.goal_event AND c.arm = a.arm
    LEFT JOIN converted v ON v.base_event = p.base_event AND v.goal_event = p.goal_event AND v.arm = a.arm
),
w AS (
    SELECT base_event, goal_event,
           max(base_users) FILTER (WHERE arm = 'control') AS na, max(base_users) FILTER (WHERE arm = 'test') AS nb,
           max(converted) FILTER (WHERE arm = 'control') AS ka, max(converted) FILTER (WHERE arm = 'test') AS kb
    FROM rates GROUP BY base_event, goal_event
),
zz AS (
    SELECT *, CAST(ka + kb AS DOUBLE) / nullif(na + nb, 0) AS p,
           CASE WHEN na > 0 AND nb > 0 AND (ka + kb) > 0 AND (ka + kb) < (na + nb)
                THEN (CAST(ka AS DOUBLE) / na - CAST(kb AS DOUBLE) / nb)
                     / sqrt((ka + kb) / (na + nb) * (1 - (ka + kb) / (na + nb)) * (1.0 / na + 1.0 / nb)) END AS z
    FROM w
),
grid AS (
    SELECT base_event, goal_event, z, i, abs(z) * i / 2000.0 AS x,
           CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w
    FROM zz, range(0, 2001) AS g(i)
    WHERE z IS NOT NULL
),
tail AS (
    SELECT base_event, goal_event, 0.5 + sign(max(z)) * sum(w * exp(-x * x / 2) / sqrt(2 * pi())) * max(abs(z)) / 2000.0 / 3 AS cdf
    FROM grid GROUP BY base_event, goal_event
)
SELECT zz.base_event, zz.goal_event, CAST(na AS BIGINT) AS n_control, CAST(nb AS BIGINT) AS n_test,
       CAST(ka AS BIGINT) AS k_control, CAST(kb AS BIGINT) AS k_test, zz.z, tail.cdf AS p_value, tail.cdf < 0.05 AS significant
FROM zz LEFT JOIN tail ON tail.base_event = zz.base_event AND tail.goal_event = zz.goal_event
