-- Revenue per user in each arm.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2')
SELECT "group" AS arm, coalesce(sum(amount), 0) AS revenue, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       coalesce(sum(amount), 0) / count(DISTINCT user_id) AS arpu
FROM x GROUP BY "group"
