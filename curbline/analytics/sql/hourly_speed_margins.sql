-- Speed by pickup hour with the half-width of its 95% interval, taking each date as one draw.
WITH plausible AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips
    WHERE seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100
),
dates AS (
    SELECT hour(tpep_pickup_datetime)::INTEGER AS hour, count(*) AS trips,
           sum(trip_distance) AS miles, sum(seconds) / 3600 AS hours
    FROM plausible
    GROUP BY 1, tpep_pickup_datetime::DATE
),
speeds AS (
    SELECT hour, sum(miles) / sum(hours) AS avg_speed FROM dates GROUP BY hour
)
SELECT hour, sum(trips)::BIGINT AS trip_count, count(*) AS date_count, avg_speed,
       1.96 * stddev_samp(miles - avg_speed * hours) / sqrt(count(*)) / avg(hours) AS margin
FROM dates JOIN speeds USING (hour)
GROUP BY hour, avg_speed
