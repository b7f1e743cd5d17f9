-- New users, payers and revenue for every pair of an enrolment date and an arm.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
payers AS (SELECT DISTINCT user_id FROM x WHERE event_name = 'first_deposit')
SELECT d.first_dt, a.arm, count(DISTINCT x.user_id) AS new_users,
       count(DISTINCT x.user_id) FILTER (WHERE x.user_id IN (SELECT user_id FROM payers)) AS payers,
       coalesce(sum(x.amount), 0) AS revenue
FROM (SELECT DISTINCT first_dt FROM x) d CROSS JOIN (SELECT DISTINCT "group" AS arm FROM x) a
LEFT JOIN x ON x.first_dt IS NOT DISTINCT FROM d.first_dt AND x."group" IS NOT DISTINCT FROM a.arm
GROUP BY d.first_dt, a.arm
