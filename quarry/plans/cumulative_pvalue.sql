-- The ARPU t-test (pooled, lower tail) on per-user totals to date, for every observed event date.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
dates AS (SELECT DISTINCT CAST(event_ts AS DATE) AS event_date FROM x),
totals AS (
    SELECT d.event_date, x."group" AS arm, x.user_id, coalesce(sum(x.amount), 0) AS total
    FROM dates d JOIN x ON CAST(x.event_ts AS DATE) <= d.event_date
    GROUP BY d.event_date, x."group", x.user_id
),
m AS (
    SELECT d.event_date,
           count(t.total) FILTER (WHERE t.arm = 'control') AS na, count(t.total) FILTER (WHERE t.arm = 'test') AS nb,
           avg(t.total) FILTER (WHERE t.arm = 'control') AS ma, avg(t.total) FILTER (WHERE t.arm = 'test') AS mb,
           coalesce(var_samp(t.total) FILTER (WHERE t.arm = 'control'), 0) AS va,
           coalesce(var_samp(t.total) FILTER (WHERE t.arm = 'test'), 0) AS vb
    FROM dates d LEFT JOIN totals t ON t.event_date = d.event_date
    GROUP BY d.event_date
),
st AS (
    SELECT *, CAST(na + nb - 2 AS DOUBLE) AS df,
           CASE WHEN na > 0 AND nb > 0 AND na + nb - 2 >= 1
                     AND ((na - 1) * va + (nb - 1) * vb) / (na + nb - 2) * (1.0 / na + 1.0 / nb) > 0
                THEN (ma - mb) / sqrt(((na - 1) * va + (nb - 1) * vb) / (na + nb - 2) * (1.0 / na + 1.0 / nb)) END AS t
    FROM m
),
grid AS (
    SELECT event_date, t, df, i, abs(t) * i / 2000.0 AS x,
           CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w
    FROM st, range(0, 2001) AS g(i)
    WHERE t IS NOT NULL
),
tail AS (
    SELECT event_date, 0.5 + sign(max(t)) * sum(w * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi())
                                   * pow(1 + x * x / df, -(df + 1) / 2)) * max(abs(t)) / 2000.0 / 3 AS cdf
    FROM grid GROUP BY event_date, df
)
SELECT st.event_date, CAST(na AS BIGINT) AS n_a, CAST(nb AS BIGINT) AS n_b, st.t, tail.cdf AS p_value
FROM st LEFT JOIN tail ON tail.event_date = st.event_date
