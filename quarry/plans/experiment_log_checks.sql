-- One validation row per experiment: duplicates, arm sizes, overlap, split test and coverage.
WITH base AS (
    SELECT ab_test, count(*) AS rows, min(event_ts) AS first_event, max(event_ts) AS last_event
    FROM experiment_events GROUP BY ab_test
),
dist AS (SELECT ab_test, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM experiment_events) GROUP BY ab_test),
per_user AS (
    SELECT ab_test, user_id, bool_or("group" = 'control') AS in_c, bool_or("group" = 'test') AS in_t
    FROM experiment_events GROUP BY ab_test, user_id
),
u AS (
    SELECT ab_test, count(*) AS users, count(*) FILTER (WHERE in_c) AS cu, count(*) FILTER (WHERE in_t) AS tu,
           count(*) FILTER (WHERE in_c AND in_t) AS ou
    FROM per_user GROUP BY ab_test
),
zz AS (
    SELECT b.ab_test, b.rows, d.distinct_rows, u.users, u.cu, u.tu, u.ou, b.first_event, b.last_event,
           CASE WHEN u.cu > 0 AND u.cu < u.users
                THEN (CAST(u.cu AS DOUBLE) / u.users - 0.5)
                     / sqrt(CAST(u.cu AS DOUBLE) / u.users * (1 - CAST(u.cu AS DOUBLE) / u.users) / u.users) END AS z
    FROM base b JOIN dist d USING (ab_test) JOIN u USING (ab_test)
),
grid AS (
    SELECT ab_test, z, i, abs(z) * i / 2000.0 AS x,
           CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w
    FROM zz, range(0, 2001) AS g(i)
    WHERE z IS NOT NULL
),
tail AS (
    SELECT ab_test, 0.5 + sign(max(z)) * sum(w * exp(-x * x / 2) / sqrt(2 * pi())) * max(abs(z)) / 2000.0 / 3 AS cdf
    FROM grid GROUP BY ab_test
)
SELECT zz.ab_test, CAST(rows AS BIGINT) AS rows, CAST(rows - distinct_rows AS BIGINT) AS surplus_rows,
       CAST(users AS BIGINT) AS users, CAST(cu AS BIGINT) AS control_users, CAST(tu AS BIGINT) AS test_users,
       CAST(ou AS BIGINT) AS overlap_users, first_event, last_event,
       CASE WHEN zz.z IS NOT NULL THEN 2 * (1 - (0.5 + abs(tail.cdf - 0.5))) END AS srm_p_value,
       CASE WHEN zz.z IS NOT NULL THEN 2 * (1 - (0.5 + abs(tail.cdf - 0.5))) >= 0.05 END AS split_ok
FROM zz LEFT JOIN tail ON tail.ab_test = zz.ab_test
