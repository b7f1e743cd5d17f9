-- Completed rides and revenue per order date as known at the end of every later date: the feed replayed for each date.
WITH ends AS (
    SELECT CAST(unnest(generate_series(CAST(min(order_ts) AS DATE), CAST(max(CAST(updated_ts AS DATE)) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
    FROM rides
),
ranked AS (
    SELECT e.day, r.*, row_number() OVER (
        PARTITION BY e.day, ride_id
        ORDER BY updated_ts DESC,
                 CASE WHEN status IN ('completed', 'cancelled_by_driver', 'cancelled_by_rider') THEN 2
                      WHEN status = 'accepted' THEN 1 WHEN status = 'created' THEN 0 ELSE -1 END DESC,
                 status DESC, rider_id DESC, driver_id DESC NULLS LAST, city DESC, tariff DESC, payment_type DESC,
                 order_ts DESC, distance_km DESC NULLS LAST, duration_min DESC NULLS LAST, fare_rub DESC NULLS LAST,
                 rider_comment DESC NULLS LAST) AS rn
    FROM ends e JOIN rides r ON CAST(r.updated_ts AS DATE) <= e.day
),
known AS (
    SELECT CAST(order_ts AS DATE) AS order_date, day, count(*) AS completed, sum(fare_rub) AS revenue
    FROM ranked WHERE rn = 1 AND status = 'completed' GROUP BY ALL
),
figures AS (
    SELECT d.order_date, CAST(e.day - d.order_date AS INTEGER) AS days_after,
           coalesce(k.completed, 0) AS completed, coalesce(k.revenue, 0.0) AS revenue
    FROM (SELECT DISTINCT CAST(order_ts AS DATE) AS order_date FROM rides) d
    JOIN ends e ON e.day >= d.order_date
    LEFT JOIN known k ON k.order_date = d.order_date AND k.day = e.day
)
SELECT *, completed / nullif(first_value(completed) OVER w, 0) AS completed_share,
       revenue / nullif(first_value(revenue) OVER w, 0) AS revenue_share
FROM figures WINDOW w AS (PARTITION BY order_date ORDER BY days_after DESC)
