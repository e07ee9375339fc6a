-- What each monthly file contributes to each pickup month.
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, file_month,
       count(*) AS row_count,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       sum(trip_distance) AS total_distance
FROM trips
GROUP BY 1, 2
