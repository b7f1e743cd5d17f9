-- Quartiles of total deposits per paying user (positive amounts) in each arm.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
totals AS (SELECT "group" AS arm, user_id, sum(amount) AS total FROM x WHERE amount > 0 GROUP BY "group", user_id)
SELECT arm, CAST(count(*) AS BIGINT) AS payers, quantile_cont(total, 0.25) AS q25, quantile_cont(total, 0.5) AS q50,
       quantile_cont(total, 0.75) AS q75
FROM totals GROUP BY arm
