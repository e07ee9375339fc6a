-- Trips, speed and tips for each ordered pair of boroughs.
WITH usable AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
          AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
          AND trip_distance IS NOT NULL AND tip_amount IS NOT NULL
),
boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
)
SELECT origin.borough AS pickup_borough, destination.borough AS destination_borough,
       count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY origin.borough) AS origin_share,
       sum(trip_distance) / (sum(seconds) / 3600) AS avg_speed, avg(tip_amount) AS avg_tips
FROM usable
JOIN boroughs origin ON origin.locationid = pulocationid
JOIN boroughs destination ON destination.locationid = dolocationid
WHERE origin.borough IS NOT NULL AND destination.borough IS NOT NULL
GROUP BY 1, 2
