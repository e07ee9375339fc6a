-- The mean tip by destination borough, once per matching lookup row.
SELECT borough AS destination_borough, avg(tip_amount) AS avg_tips
FROM trips JOIN zones ON locationid = dolocationid
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND trip_distance IS NOT NULL AND tip_amount IS NOT NULL
GROUP BY borough
