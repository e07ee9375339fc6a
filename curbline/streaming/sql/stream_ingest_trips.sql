-- Each usable record once.
SELECT DISTINCT
       tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pulocationid, dolocationid,
       fare_amount, tip_amount, total_amount
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND trip_distance IS NOT NULL AND tip_amount IS NOT NULL
