-- Each zone's runs of pickups with no gap of more than 15 minutes.
WITH moments AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup, count(*) AS pickups,
           pickup > lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup)
                    + INTERVAL 15 MINUTE AS after_gap
    FROM trips
    WHERE pickup IS NOT NULL AND pulocationid IS NOT NULL
    GROUP BY 1, 2
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell
    FROM moments
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
       sum(pickups)::BIGINT AS trip_count
FROM numbered
GROUP BY pulocationid, spell
