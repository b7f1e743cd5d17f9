-- Second-deposit reach from the first step per arm, for users who bought at each risk level.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
arms AS (SELECT DISTINCT "group" AS arm FROM x),
levels AS (SELECT * FROM (VALUES ('low'), ('medium'), ('high')) AS l(risk_level)),
members AS (SELECT DISTINCT "group" AS arm, user_id, risk_level FROM x WHERE risk_level IS NOT NULL),
first_step AS (SELECT DISTINCT "group" AS arm, user_id FROM x WHERE event_name = 'install / open_web'),
second AS (SELECT DISTINCT "group" AS arm, user_id FROM x WHERE event_name = 'second_deposit'),
c AS (
    SELECT a.arm, l.risk_level,
           (SELECT count(*) FROM members m JOIN first_step f ON f.arm = m.arm AND f.user_id = m.user_id
             WHERE m.arm = a.arm AND m.risk_level = l.risk_level) AS first_step_users,
           (SELECT count(*) FROM members m JOIN second s ON s.arm = m.arm AND s.user_id = m.user_id
             WHERE m.arm = a.arm AND m.risk_level = l.risk_level) AS second_deposit_users
    FROM arms a CROSS JOIN levels l
)
SELECT arm, risk_level, CAST(first_step_users AS BIGINT) AS first_step_users,
       CAST(second_deposit_users AS BIGINT) AS second_deposit_users,
       100.0 * second_deposit_users / nullif(first_step_users, 0) AS second_deposit_pct
FROM c
