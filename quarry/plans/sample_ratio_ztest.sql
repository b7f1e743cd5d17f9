-- Two-sided z-test that control holds half of the experiment's distinct users.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
c AS (SELECT count(DISTINCT user_id) AS n, count(DISTINCT user_id) FILTER (WHERE "group" = 'control') AS control FROM x),
s AS (SELECT n, control, CAST(control AS DOUBLE) / nullif(n, 0) AS share FROM c),
zz AS (SELECT *, CASE WHEN share > 0 AND share < 1 THEN (share - 0.5) / sqrt(share * (1 - share) / n) END AS z FROM s),
grid AS (
    SELECT z, i, abs(z) * i / 2000.0 AS x,
           CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w
    FROM zz, range(0, 2001) AS g(i)
    WHERE z IS NOT NULL
),
tail AS (
    SELECT 0.5 + sign(max(z)) * sum(w * exp(-x * x / 2) / sqrt(2 * pi())) * max(abs(z)) / 2000.0 / 3 AS cdf
    FROM grid 
)
SELECT CAST(n AS BIGINT) AS n, CAST(control AS BIGINT) AS control, share, zz.z,
       CASE WHEN zz.z IS NOT NULL THEN 2 * (1 - (0.5 + abs(tail.cdf - 0.5))) END AS p_value
FROM zz LEFT JOIN tail ON true
