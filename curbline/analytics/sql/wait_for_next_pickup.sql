-- The wait from each drop-off to the next pickup in its zone.
WITH used AS (
    SELECT pulocationid, dolocationid,
           tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
    FROM trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND dropoff > pickup
),
waits AS (
    SELECT arrival.dolocationid AS locationid, hour(arrival.dropoff)::INTEGER AS hour,
           (epoch_us(fare.pickup) - epoch_us(arrival.dropoff)) / 1000000 AS wait
    FROM used arrival
    ASOF LEFT JOIN used fare
        ON fare.pulocationid = arrival.dolocationid AND arrival.dropoff <= fare.pickup
)
SELECT locationid, hour, count(*) AS dropoffs, count(*) FILTER (wait <= 3600) AS served,
       avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM waits
GROUP BY locationid, hour
