-- Total deposits per arm and user, 0 for users who never deposit.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2')
SELECT "group" AS arm, user_id, coalesce(sum(amount), 0) AS total FROM x GROUP BY "group", user_id
