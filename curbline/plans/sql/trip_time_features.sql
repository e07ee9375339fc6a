-- Each trip's hour, month, duration and speed.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
       hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
       month(tpep_pickup_datetime)::INTEGER AS month_number,
       upper(monthname(tpep_pickup_datetime)) AS month_name,
       (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000
           AS duration_seconds,
       duration_seconds / 3600 AS duration_hours,
       trip_distance / duration_hours AS speed
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
