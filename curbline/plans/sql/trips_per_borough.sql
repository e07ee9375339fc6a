-- Trips per day by pickup borough, once per matching lookup row.
WITH usable AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
          AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
          AND trip_distance IS NOT NULL AND tip_amount IS NOT NULL
),
span AS (
    SELECT (epoch_us(max(tpep_pickup_datetime)) - epoch_us(min(tpep_pickup_datetime)))
           // 86400000000 AS days
    FROM usable
)
SELECT borough, count(*) // (SELECT nullif(days, 0) FROM span) AS trips
FROM usable JOIN zones ON locationid = pulocationid
GROUP BY borough
