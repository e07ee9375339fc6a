-- Each borough's yearly change in minutes per mile, over the months that both years have a file
-- for, split into traffic and the mix of routes.
WITH boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
),
compared AS (
    SELECT DISTINCT file_month AS month, year(file_month)::INTEGER AS pickup_year
    FROM trips
    WHERE file_month - INTERVAL 1 YEAR IN (SELECT file_month FROM trips)
),
plausible AS (
    SELECT borough, pulocationid, dolocationid, trip_distance AS miles,
           date_trunc('month', tpep_pickup_datetime) AS pickup_month,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips JOIN boroughs ON locationid = pulocationid
    WHERE seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100
      AND borough IS NOT NULL AND dolocationid IS NOT NULL
),
earlier AS (
    FROM plausible JOIN compared ON month = pickup_month + INTERVAL 1 YEAR
),
routes_before AS (
    SELECT pulocationid, dolocationid, pickup_year, sum(seconds) / 60 / sum(miles) AS old_pace
    FROM earlier
    GROUP BY 1, 2, 3
),
years_before AS (
    SELECT borough, pickup_year, count(*) AS trips_before, sum(seconds) / 60 / sum(miles) AS old_pace
    FROM earlier
    GROUP BY 1, 2
),
years AS (
    SELECT borough, pickup_year, count(*) AS trip_count,
           sum(seconds) / 60 / sum(miles) AS minutes_per_mile,
           coalesce(sum(seconds / 60 - miles * old_pace), 0) / sum(miles) AS traffic_effect
    FROM plausible
    JOIN compared ON month = pickup_month
    LEFT JOIN routes_before USING (pulocationid, dolocationid, pickup_year)
    GROUP BY 1, 2
)
SELECT borough, pickup_year, months, trip_count, trips_before, minutes_per_mile,
       minutes_per_mile - old_pace AS pace_change, traffic_effect,
       pace_change - traffic_effect AS mix_effect
FROM years
JOIN years_before USING (borough, pickup_year)
JOIN (SELECT pickup_year, count(*)::INTEGER AS months FROM compared GROUP BY 1) USING (pickup_year)
