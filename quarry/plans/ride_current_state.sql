-- One current row per ride: its latest change, a final status winning ties on update time.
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
SELECT * FROM cur
