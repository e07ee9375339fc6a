-- A fresh hourly report over the files up to each month.
WITH usable AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
          AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
          AND trip_distance IS NOT NULL AND tip_amount IS NOT NULL
),
editions AS (
    SELECT as_of_month, usable.*
    FROM (SELECT DISTINCT file_month AS as_of_month FROM trips)
    JOIN usable ON file_month <= as_of_month
),
spans AS (
    SELECT as_of_month,
           (epoch_us(max(tpep_pickup_datetime)) - epoch_us(min(tpep_pickup_datetime)))
           // 86400000000 AS days
    FROM editions
    GROUP BY as_of_month
)
SELECT as_of_month, hour(tpep_pickup_datetime)::INTEGER AS hour, count(*) AS trip_count,
       count(*) // nullif(any_value(days), 0) AS trips,
       sum(trip_distance) / (sum(seconds) / 3600) AS avg_speed
FROM editions JOIN spans USING (as_of_month)
GROUP BY 1, 2
