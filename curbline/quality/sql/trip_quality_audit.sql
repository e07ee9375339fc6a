-- The rows with each kind of fault in each monthly file.
WITH measured AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds,
           coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
           + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
           + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
           + coalesce(airport_fee, 0) - total_amount AS gap
    FROM trips
)
SELECT file_month, count(*) AS row_count,
       count(*) FILTER (NOT (tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
                             AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
                             AND trip_distance IS NOT NULL AND tip_amount IS NOT NULL)) AS unusable,
       count(*) FILTER (tpep_pickup_datetime < file_month) AS before_month,
       count(*) FILTER (tpep_pickup_datetime >= file_month + INTERVAL 1 MONTH) AS after_month,
       count(*) FILTER (seconds < 60 OR seconds > 10800) AS bad_duration,
       count(*) FILTER (trip_distance <= 0 OR trip_distance > 100 OR isnan(trip_distance))
           AS bad_distance,
       count(*) FILTER (tip_amount < 0) AS negative_tip,
       count(*) FILTER (abs(gap) > 0.005 OR isnan(gap)) AS wrong_total
FROM measured
GROUP BY file_month
