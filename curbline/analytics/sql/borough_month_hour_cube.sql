-- Trips, speed and tips for every subset of borough, month and hour.
WITH usable AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
          AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
          AND trip_distance IS NOT NULL AND tip_amount IS NOT NULL
),
boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
),
labelled AS (
    SELECT *, month(tpep_pickup_datetime)::INTEGER AS month_number,
           hour(tpep_pickup_datetime)::INTEGER AS hour
    FROM usable LEFT JOIN boroughs ON locationid = pulocationid
)
SELECT grouping(borough) = 0 AS by_borough, grouping(month_number) = 0 AS by_month,
       grouping(hour) = 0 AS by_hour, borough, month_number, hour, count(*) AS trip_count,
       sum(trip_distance) / (sum(seconds) / 3600) AS avg_speed, avg(tip_amount) AS avg_tips
FROM labelled
GROUP BY CUBE (borough, month_number, hour)
HAVING trip_count > 0
