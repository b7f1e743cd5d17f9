-- ARPU to date per arm for every observed event date, from the arm's first active date.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
dates AS (SELECT DISTINCT CAST(event_ts AS DATE) AS event_date FROM x),
arms AS (SELECT DISTINCT "group" AS arm FROM x)
SELECT d.event_date, a.arm, coalesce(sum(x.amount), 0) AS revenue, CAST(count(DISTINCT x.user_id) AS BIGINT) AS users,
       coalesce(sum(x.amount), 0) / count(DISTINCT x.user_id) AS arpu
FROM dates d CROSS JOIN arms a
JOIN x ON x."group" = a.arm AND CAST(x.event_ts AS DATE) <= d.event_date
GROUP BY d.event_date, a.arm
