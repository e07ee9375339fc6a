-- Every trip with the boroughs of both its zones.
WITH boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
)
SELECT file_month,
       tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pulocationid, dolocationid,
       fare_amount, tip_amount, total_amount,
       origin.borough AS pickup_borough, destination.borough AS destination_borough
FROM trips
LEFT JOIN boroughs origin ON origin.locationid = pulocationid
LEFT JOIN boroughs destination ON destination.locationid = dolocationid
