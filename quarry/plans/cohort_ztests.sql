-- Per risk cohort, z-test of second-deposit conversion among first depositors, control against test.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
levels AS (SELECT * FROM (VALUES ('low'), ('medium'), ('high')) AS l(risk_level)),
members AS (SELECT DISTINCT user_id, risk_level FROM x WHERE risk_level IS NOT NULL),
base AS (SELECT DISTINCT "group" AS arm, user_id FROM x WHERE event_name = 'first_deposit'),
goal AS (SELECT DISTINCT "group" AS arm, user_id FROM x WHERE event_name = 'second_deposit'),
c AS (
    SELECT l.risk_level,
           (SELECT count(*) FROM base b JOIN members m ON m.user_id = b.user_id AND m.risk_level = l.risk_level WHERE b.arm = 'control') AS na,
           (SELECT count(*) FROM base b JOIN members m ON m.user_id = b.user_id AND m.risk_level = l.risk_level WHERE b.arm = 'test') AS nb,
           (SELECT count(*) FROM goal g JOIN members m ON m.user_id = g.user_id AND m.risk_level = l.risk_level WHERE g.arm = 'control') AS ka,
           (SELECT count(*) FROM goal g JOIN members m ON m.user_id = g.user_id AND m.risk_level = l.risk_level WHERE g.arm = 'test') AS kb
    FROM levels l
),
zz AS (
    SELECT *,
           CASE WHEN (ka + kb) > 0 AND (ka + kb) < (na + nb)
                THEN (CAST(ka AS DOUBLE) / na - CAST(kb AS DOUBLE) / nb)
                     / sqrt((ka + kb) / (na + nb) * (1 - (ka + kb) / (na + nb)) * (1.0 / na + 1.0 / nb)) END AS z
    FROM c WHERE na > 0 AND nb > 0
),
grid AS (
    SELECT risk_level, z, i, abs(z) * i / 2000.0 AS x,
           CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w
    FROM zz, range(0, 2001) AS g(i)
    WHERE z IS NOT NULL
),
tail AS (
    SELECT risk_level, 0.5 + sign(max(z)) * sum(w * exp(-x * x / 2) / sqrt(2 * pi())) * max(abs(z)) / 2000.0 / 3 AS cdf
    FROM grid GROUP BY risk_level
)
SELECT zz.risk_level, CAST(na AS BIGINT) AS n_control, CAST(nb AS BIGINT) AS n_test, CAST(ka AS BIGINT) AS k_control,
       CAST(kb AS BIGINT) AS k_test, CAST(ka AS DOUBLE) / na AS rate_control, CAST(kb AS DOUBLE) / nb AS rate_test,
       zz.z, tail.cdf AS p_value
FROM zz LEFT JOIN tail ON tail.risk_level = zz.risk_level
