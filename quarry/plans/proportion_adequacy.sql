-- Whether each arm's conversion has more than ten successes and ten failures.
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
)
SELECT base_event, goal_event, arm, CAST(converted AS BIGINT) AS successes, CAST(base_users - converted AS BIGINT) AS failures,
       converted > 10 AND base_users - converted > 10 AS adequate
FROM rates
