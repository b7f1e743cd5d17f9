-- Unequal-variance variant of the ARPU test, lower tail.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
totals AS (SELECT "group" AS arm, user_id, coalesce(sum(amount), 0) AS total FROM x GROUP BY "group", user_id),
m AS (
    SELECT count(total) FILTER (WHERE arm = 'control') AS na, count(total) FILTER (WHERE arm = 'test') AS nb,
           avg(total) FILTER (WHERE arm = 'control') AS ma, avg(total) FILTER (WHERE arm = 'test') AS mb,
           var_samp(total) FILTER (WHERE arm = 'control') AS va, var_samp(total) FILTER (WHERE arm = 'test') AS vb
    FROM totals
),
st AS (
    SELECT *,
           CASE WHEN na >= 2 AND nb >= 2 AND va / na + vb / nb > 0 THEN (ma - mb) / sqrt(va / na + vb / nb) END AS t,
           CASE WHEN na >= 2 AND nb >= 2 AND va / na + vb / nb > 0
                THEN pow(va / na + vb / nb, 2) / (pow(va / na, 2) / (na - 1) + pow(vb / nb, 2) / (nb - 1)) END AS df
    FROM m
),
grid AS (
    SELECT t, df, i, abs(t) * i / 2000.0 AS x,
           CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w
    FROM st, range(0, 2001) AS g(i)
    WHERE t IS NOT NULL
),
tail AS (
    SELECT 0.5 + sign(max(t)) * sum(w * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi())
                                   * pow(1 + x * x / df, -(df + 1) / 2)) * max(abs(t)) / 2000.0 / 3 AS cdf
    FROM grid GROUP BY df
)
SELECT CAST(na AS BIGINT) AS n_a, CAST(nb AS BIGINT) AS n_b, st.t, st.df, tail.cdf AS p_value, tail.cdf < 0.05 AS significant
FROM st LEFT JOIN tail ON true
