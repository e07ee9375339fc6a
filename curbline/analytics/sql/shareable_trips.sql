-- Rides of small parties, and the pairs that they form with a wait of at most five minutes.
WITH boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
),
rides AS (
    SELECT DISTINCT pulocationid, dolocationid, tpep_pickup_datetime AS pickup,
           tpep_dropoff_datetime AS dropoff
    FROM trips
    WHERE (epoch_us(dropoff) - epoch_us(pickup)) // 1000000 BETWEEN 60 AND 10800
      AND trip_distance > 0 AND trip_distance <= 100
      AND dolocationid IS NOT NULL AND passenger_count BETWEEN 1 AND 2
),
gaps AS (
    SELECT *, pickup > lag(pickup) OVER in_order + INTERVAL 5 MINUTE AS opens
    FROM rides
    WINDOW in_order AS (PARTITION BY pulocationid, dolocationid ORDER BY pickup, dropoff)
),
chains AS (
    SELECT *, count(*) FILTER (opens) OVER in_order AS chain_no
    FROM gaps
    WINDOW in_order AS (PARTITION BY pulocationid, dolocationid ORDER BY pickup, dropoff)
),
places AS (
    SELECT *, row_number() OVER (
        PARTITION BY pulocationid, dolocationid, chain_no ORDER BY pickup
    ) AS place
    FROM chains
)
SELECT borough, hour(pickup)::INTEGER AS hour, count(*) AS rides,
       count(*) FILTER (place % 2 = 0) AS pairs, pairs / count(*) AS saved_share
FROM places JOIN boroughs ON locationid = pulocationid
WHERE borough IS NOT NULL
GROUP BY 1, 2
