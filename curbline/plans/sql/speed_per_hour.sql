-- Total miles over total hours by pickup hour.
WITH usable AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
          AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
          AND trip_distance IS NOT NULL AND tip_amount IS NOT NULL
)
SELECT hour(tpep_pickup_datetime)::INTEGER AS hour, sum(trip_distance) / (sum(seconds) / 3600) AS avg_speed
FROM usable
GROUP BY 1
