-- ARPU difference of users observed for a week, by a mixture sequential test with prior variance 25.
WITH x AS (SELECT * FROM experiment_events WHERE ab_test = 'onboarding_redesign_q2'),
starts AS (SELECT "group" AS arm, user_id, min(first_dt) AS start FROM x GROUP BY ALL),
totals AS (
    SELECT s.arm, s.user_id, s.start + 6 AS done,
           coalesce(sum(x.amount) FILTER (WHERE CAST(x.event_ts AS DATE) <= s.start + 6), 0) AS total
    FROM starts s JOIN x ON x."group" = s.arm AND x.user_id = s.user_id GROUP BY ALL
),
dates AS (SELECT DISTINCT CAST(event_ts AS DATE) AS event_date FROM x),
m AS (
    SELECT event_date, count(total) FILTER (WHERE arm = 'control') AS na, count(total) FILTER (WHERE arm = 'test') AS nb,
           avg(total) FILTER (WHERE arm = 'control') AS ma, avg(total) FILTER (WHERE arm = 'test') AS mb,
           var_samp(total) FILTER (WHERE arm = 'control') AS va, var_samp(total) FILTER (WHERE arm = 'test') AS vb
    FROM dates LEFT JOIN totals ON done <= event_date GROUP BY event_date
),
v AS (SELECT *, va / nullif(na, 0) + vb / nullif(nb, 0) AS v FROM m),
q AS (
    SELECT *, CASE WHEN na > 1 AND nb > 1 AND v > 0
                   THEN sqrt((v + 25) / v) * exp(-25 * (mb - ma) * (mb - ma) / (2 * v * (v + 25))) ELSE 1 END AS q FROM v
),
p AS (SELECT *, least(1.0, min(q) OVER (ORDER BY event_date)) AS p FROM q)
SELECT event_date, na AS n_control, nb AS n_test, ma AS mean_control, mb AS mean_test, p AS p_value, p < 0.05 AS significant FROM p
