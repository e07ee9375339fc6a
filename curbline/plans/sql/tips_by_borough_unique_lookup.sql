-- The mean tip by destination borough, with each id's greatest label.
WITH boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
)
SELECT borough AS destination_borough, avg(tip_amount) AS avg_tips
FROM trips JOIN boroughs ON locationid = dolocationid
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND trip_distance IS NOT NULL AND tip_amount IS NOT NULL
GROUP BY borough
