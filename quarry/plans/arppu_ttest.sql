-- Pooled t-test, lower tail, that control ARPPU is below test ARPPU.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
payers AS (SELECT DISTINCT user_id FROM x WHERE event_name = 'first_deposit'),
totals AS (SELECT "group" AS arm, user_id, coalesce(sum(amount), 0) AS total FROM x
           WHERE user_id IN (SELECT user_id FROM payers) GROUP BY "group", user_id),
m AS (
    SELECT count(total) FILTER (WHERE arm = 'control') AS na, count(total) FILTER (WHERE arm = 'test') AS nb,
           avg(total) FILTER (WHERE arm = 'control') AS ma, avg(total) FILTER (WHERE arm = 'test') AS mb,
           coalesce(var_samp(total) FILTER (WHERE arm = 'control'), 0) AS va,
           coalesce(var_samp(total) FILTER (WHERE arm = 'test'), 0) AS vb
    FROM totals
),
st AS (
    SELECT *, CAST(na + nb - 2 AS DOUBLE) AS df,
           CASE WHEN na + nb - 2 >= 1 AND na > 0 AND nb > 0
                     AND ((na - 1) * va + (nb - 1) * vb) / (na + nb - 2) * (1.0 / na + 1.0 / nb) > 0
                THEN (ma - mb) / sqrt(((na - 1) * va + (nb - 1) * vb) / (na + nb - 2) * (1.0 / na + 1.0 / nb)) END AS t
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
SELECT CAST(na AS BIGINT) AS n_a, CAST(nb AS BIGINT) AS n_b, ma AS mean_a, mb AS mean_b, st.t, st.df,
       tail.cdf AS p_value, tail.cdf < 0.05 AS significant
FROM st LEFT JOIN tail ON true
