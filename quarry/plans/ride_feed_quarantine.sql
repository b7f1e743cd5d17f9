-- Contradictory rows of the ride feed with the reasons against them.
WITH disputed AS (
    SELECT ride_id FROM rides GROUP BY ride_id
    HAVING count(DISTINCT rider_id) > 1 OR count(DISTINCT city) > 1 OR count(DISTINCT order_ts) > 1
),
checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN status IN ('accepted', 'completed') AND driver_id IS NULL THEN 'driver' END,
        CASE WHEN status = 'completed' AND (coalesce(distance_km, -1) < 0 OR coalesce(duration_min, -1) < 0 OR coalesce(fare_rub, -1) < 0
                  OR isnan(distance_km) OR isnan(duration_min) OR isnan(fare_rub)) THEN 'measure' END,
        CASE WHEN ride_id IN (SELECT ride_id FROM disputed) THEN 'order' END,
        CASE WHEN status NOT IN ('created', 'accepted', 'completed', 'cancelled_by_driver', 'cancelled_by_rider') THEN 'status' END,
        CASE WHEN updated_ts < order_ts THEN 'time' END) AS reasons
    FROM rides
)
SELECT * FROM checked WHERE reasons <> ''
