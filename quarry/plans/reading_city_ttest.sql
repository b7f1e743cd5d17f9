-- Welch test, upper tail, that St Petersburg users read more hours than Moscow users.
WITH dedup AS (
    SELECT row_no, city, puid, hours
    FROM (SELECT *, row_number() OVER (PARTITION BY puid ORDER BY row_no) AS rn FROM reader_hours)
    WHERE rn = 1
),
m AS (
    SELECT count(hours) FILTER (WHERE city = 'Санкт-Петербург') AS na, count(hours) FILTER (WHERE city = 'Москва') AS nb,
           avg(hours) FILTER (WHERE city = 'Санкт-Петербург') AS ma, avg(hours) FILTER (WHERE city = 'Москва') AS mb,
           var_samp(hours) FILTER (WHERE city = 'Санкт-Петербург') AS va, var_samp(hours) FILTER (WHERE city = 'Москва') AS vb
    FROM dedup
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
SELECT CAST(na AS BIGINT) AS n_a, CAST(nb AS BIGINT) AS n_b, ma AS mean_a, mb AS mean_b, st.t, st.df,
       1 - tail.cdf AS p_value, 1 - tail.cdf < 0.05 AS significant
FROM st LEFT JOIN tail ON true
