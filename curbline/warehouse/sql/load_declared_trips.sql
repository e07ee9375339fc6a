-- Every trip, with the first required column that it lacks.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pulocationid, dolocationid,
       fare_amount, tip_amount, total_amount,
       CASE WHEN tpep_pickup_datetime IS NULL THEN 'tpep_pickup_datetime'
            WHEN tpep_dropoff_datetime IS NULL THEN 'tpep_dropoff_datetime'
            WHEN trip_distance IS NULL THEN 'trip_distance'
            WHEN pulocationid IS NULL THEN 'pulocationid'
            WHEN dolocationid IS NULL THEN 'dolocationid'
            WHEN tip_amount IS NULL THEN 'tip_amount' END AS missing_column
FROM trips
