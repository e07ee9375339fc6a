-- Speed per pickup borough in one-hour windows that start every quarter hour.
WITH plausible AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips
    WHERE seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100
),
boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
),
windowed AS (
    SELECT borough, trip_distance, seconds,
           time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime)
           - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM plausible JOIN boroughs ON locationid = pulocationid
    WHERE borough IS NOT NULL
)
SELECT borough, window_start, count(*) AS trip_count,
       3600 * sum(trip_distance) / sum(seconds) AS avg_speed
FROM windowed
GROUP BY borough, window_start
