-- The newest trips that took over twice their route's mean duration.
WITH plausible AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips
    WHERE seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100
),
usual AS (
    SELECT pulocationid, dolocationid, avg(seconds) AS usual_seconds
    FROM plausible
    GROUP BY 1, 2
    HAVING count(*) >= 5
)
SELECT make_timestamp(epoch_us(recent.tpep_pickup_datetime)) AS tpep_pickup_datetime,
       usual.pulocationid, usual.dolocationid,
       (epoch_us(recent.tpep_dropoff_datetime) - epoch_us(recent.tpep_pickup_datetime)) // 1000000
           AS duration_seconds,
       usual_seconds
FROM trips_recent recent JOIN usual USING (pulocationid, dolocationid)
WHERE duration_seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100
  AND duration_seconds > 2 * usual_seconds
