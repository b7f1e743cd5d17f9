-- Distinct users per experiment and arm.
SELECT ab_test, "group" AS arm, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM experiment_events GROUP BY ab_test, "group"
