-- The reports of both plans on the newest files.
WITH conformed AS (
    SELECT make_timestamp(epoch_us(tpep_pickup_datetime)) AS tpep_pickup_datetime,
           make_timestamp(epoch_us(tpep_dropoff_datetime)) AS tpep_dropoff_datetime,
           trip_distance, pulocationid, dolocationid, fare_amount, tip_amount, total_amount
    FROM trips_recent
),
usable AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM conformed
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
),
lookups AS (
    SELECT 'standard' AS plan_name, locationid, borough FROM zones
    UNION ALL
    SELECT 'optimized', locationid, max(borough) FROM zones GROUP BY locationid
)
SELECT plan_name, 'borough' AS report, borough AS group_key,
       count(*) // (SELECT nullif(days, 0) FROM span) AS trips, NULL::DOUBLE AS average
FROM usable JOIN lookups ON locationid = pulocationid GROUP BY 1, 3
UNION ALL
SELECT unnest(['standard', 'optimized']), 'hour', hour(tpep_pickup_datetime)::VARCHAR,
       count(*) // (SELECT nullif(days, 0) FROM span), sum(trip_distance) / (sum(seconds) / 3600)
FROM usable GROUP BY 3
UNION ALL
SELECT 'standard', 'month', month(tpep_pickup_datetime)::VARCHAR,
       count(*) // (SELECT nullif(years, 0) FROM span), NULL
FROM usable GROUP BY 3
UNION ALL
SELECT 'optimized', 'month', upper(monthname(tpep_pickup_datetime)),
       count(*) // (SELECT nullif(years, 0) FROM span), NULL
FROM usable GROUP BY 3
UNION ALL
SELECT plan_name, 'tips', borough, NULL, avg(tip_amount)
FROM usable JOIN lookups ON locationid = dolocationid GROUP BY 1, 3
