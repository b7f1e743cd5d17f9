-- Distinct base and converted users on data to date, for every observed date, pair and arm seen by then.
WITH x AS (SELECT *, CAST(event_ts AS DATE) AS d FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
dates AS (SELECT DISTINCT d AS event_date FROM x),
pairs(base_event, goal_event) AS (VALUES ('registration', 'first_deposit'), ('first_deposit', 'second_deposit')),
counts AS (
    SELECT t.event_date, p.base_event, p.goal_event, x."group" AS arm,
           count(DISTINCT x.user_id) FILTER (WHERE x.event_name = p.base_event) AS base_users,
           count(DISTINCT x.user_id) FILTER (WHERE x.event_name = p.goal_event AND b.first_d <= t.event_date) AS converted
    FROM dates t JOIN x ON x.d <= t.event_date CROSS JOIN pairs p
    LEFT JOIN (SELECT user_id, event_name, min(d) AS first_d FROM x GROUP BY ALL) b
           ON b.user_id = x.user_id AND b.event_name = p.base_event
    GROUP BY ALL
)
SELECT *, CASE WHEN base_users > 0 THEN converted / CAST(base_users AS DOUBLE) END AS rate FROM counts
