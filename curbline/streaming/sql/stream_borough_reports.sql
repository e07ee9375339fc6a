-- Pickups, drop-offs, pickups per day and destination tips per borough.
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
),
boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
),
trip_ends AS (
    SELECT pulocationid AS locationid, true AS is_pickup, tip_amount FROM usable
    UNION ALL
    SELECT dolocationid, false, tip_amount FROM usable
)
SELECT borough, count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
       count(*) FILTER (is_pickup) // (SELECT nullif(days, 0) FROM span) AS trips,
       avg(tip_amount) FILTER (NOT is_pickup) AS avg_tips
FROM trip_ends JOIN boroughs USING (locationid)
WHERE borough IS NOT NULL
GROUP BY borough
