-- Trips and speed by pickup zone and hour, with the zone's name.
WITH usable AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
          AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
          AND trip_distance IS NOT NULL AND tip_amount IS NOT NULL
),
zone_names AS (
    SELECT locationid, nullif(max(zone_name), '') AS zone_name FROM zones GROUP BY locationid
)
SELECT pulocationid, hour(tpep_pickup_datetime)::INTEGER AS hour, zone_name,
       count(*) AS trip_count, sum(trip_distance) / (sum(seconds) / 3600) AS avg_speed
FROM usable LEFT JOIN zone_names ON locationid = pulocationid
GROUP BY 1, 2, 3
