-- Revenue per paying user in each arm; payers have a first deposit anywhere in the experiment.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
payers AS (SELECT DISTINCT user_id FROM x WHERE event_name = 'first_deposit'),
totals AS (SELECT "group" AS arm, user_id, coalesce(sum(amount), 0) AS total FROM x
           WHERE user_id IN (SELECT user_id FROM payers) GROUP BY "group", user_id)
SELECT arm, CAST(count(*) AS BIGINT) AS payers, avg(total) AS arppu FROM totals GROUP BY arm
