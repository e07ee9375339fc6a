-- Trips per year by month of the year.
WITH usable AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
          AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
          AND trip_distance IS NOT NULL AND tip_amount IS NOT NULL
),
span AS (
    SELECT min(tpep_pickup_datetime) AS first_pickup,
           (epoch_us(max(tpep_pickup_datetime)) - epoch_us(first_pickup)) // 86400000000 AS days,
           (strftime(first_pickup + to_days(days::INTEGER), '%Y%m%d')::BIGINT
            - strftime(first_pickup, '%Y%m%d')::BIGINT) // 10000 AS years
    FROM usable
)
SELECT upper(monthname(tpep_pickup_datetime)) AS month,
       month(tpep_pickup_datetime)::INTEGER AS month_number,
       count(*) // (SELECT nullif(years, 0) FROM span) AS trips
FROM usable
GROUP BY 1, 2
ORDER BY month_number
