-- Chi-square goodness of fit of the two arms' distinct users against an equal split.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
c AS (SELECT count(DISTINCT user_id) FILTER (WHERE "group" = 'control') AS oc,
             count(DISTINCT user_id) FILTER (WHERE "group" = 'test') AS ot FROM x),
s AS (SELECT oc, ot, (oc + ot) / 2.0 AS e FROM c),
chi AS (SELECT oc, ot, CASE WHEN e > 0 THEN (pow(oc - e, 2) + pow(ot - e, 2)) / e END AS chi2 FROM s),
zz AS (SELECT sqrt(chi2) AS z FROM chi),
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
SELECT CAST(oc AS BIGINT) AS control, CAST(ot AS BIGINT) AS test, chi2,
       CASE WHEN chi2 IS NOT NULL THEN 2 * (1 - tail.cdf) END AS p_value
FROM chi LEFT JOIN tail ON true
