-- The records that occur more than once.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pulocationid, dolocationid,
       fare_amount, tip_amount, total_amount,
       count(*) AS copies, min(file_month) AS first_file, max(file_month) AS last_file
FROM trips
GROUP BY ALL
HAVING copies >= 2
