-- Daily trips per order date, city and tariff, from the current state of each ride.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ride_id
        ORDER BY updated_ts DESC,
                 CASE WHEN status IN ('completed', 'cancelled_by_driver', 'cancelled_by_rider') THEN 2
                      WHEN status = 'accepted' THEN 1 WHEN status = 'created' THEN 0 ELSE -1 END DESC,
                 status DESC, rider_id DESC, driver_id DESC NULLS LAST, city DESC, tariff DESC, payment_type DESC,
                 order_ts DESC, distance_km DESC NULLS LAST, duration_min DESC NULLS LAST, fare_rub DESC NULLS LAST,
                 rider_comment DESC NULLS LAST) AS rn
    FROM rides
),
cur AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
SELECT CAST(order_ts AS DATE) AS order_date, city, tariff, CAST(count(*) AS BIGINT) AS rides,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE status LIKE 'cancelled%') AS BIGINT) AS cancelled,
       coalesce(sum(fare_rub) FILTER (WHERE status = 'completed'), 0) AS revenue,
       coalesce(sum(distance_km) FILTER (WHERE status = 'completed'), 0) AS distance_km,
       CAST(count(DISTINCT rider_id) AS BIGINT) AS riders,
       CAST(count(DISTINCT driver_id) FILTER (WHERE status = 'completed') AS BIGINT) AS drivers
FROM cur GROUP BY ALL
