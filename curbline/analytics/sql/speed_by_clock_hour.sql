-- Miles and hours driven in each hour of the day.
WITH plausible AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips
    WHERE seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100
),
touched AS (
    SELECT trip_distance, epoch_us(tpep_pickup_datetime) AS pickup,
           epoch_us(tpep_dropoff_datetime) AS dropoff,
           unnest(range(date_trunc('hour', tpep_pickup_datetime), tpep_dropoff_datetime,
                        INTERVAL 1 HOUR)) AS hour_start
    FROM plausible
),
pieces AS (
    SELECT *, least(dropoff, epoch_us(hour_start + INTERVAL 1 HOUR))
              - greatest(pickup, epoch_us(hour_start)) AS micros
    FROM touched
)
SELECT hour(hour_start)::INTEGER AS hour, count(*) AS trip_count,
       sum(micros) / 3600000000 AS driven_hours,
       sum(trip_distance * micros / (dropoff - pickup)) AS driven_miles,
       driven_miles / driven_hours AS avg_speed
FROM pieces
GROUP BY 1
