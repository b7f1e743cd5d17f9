-- Users active again in each full week after they start, by starting week.
WITH starts AS (
    SELECT user_id, min(first_dt) AS start FROM app_events GROUP BY user_id
),
last_day AS (
    SELECT max(CAST(event_ts AS DATE)) AS last FROM app_events
),
judged AS (
    SELECT user_id, start, CAST(k AS INTEGER) AS week_no
    FROM starts, last_day, range(0, 1000) AS weeks(k)
    WHERE start + CAST(7 * k + 6 AS INTEGER) <= last
),
active AS (
    SELECT DISTINCT e.user_id, CAST(floor((CAST(e.event_ts AS DATE) - s.start) / 7) AS INTEGER) AS week_no
    FROM app_events e JOIN starts s USING (user_id)
    WHERE CAST(e.event_ts AS DATE) >= s.start
)
SELECT CAST(date_trunc('week', j.start) AS DATE) AS cohort_week, j.week_no, count(*) AS users,
       count(a.user_id) AS active_users, count(a.user_id) / count(*) AS retention
FROM judged j LEFT JOIN active a ON a.user_id = j.user_id AND a.week_no = j.week_no
GROUP BY ALL
