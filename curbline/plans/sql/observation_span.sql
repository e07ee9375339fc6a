-- The span of all usable trips, and of those picked up in their file's month.
WITH usable AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
          AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
          AND trip_distance IS NOT NULL AND tip_amount IS NOT NULL
),
scopes AS (
    SELECT 'all' AS scope, count(*) AS trip_count,
           min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
    FROM usable
    UNION ALL
    SELECT 'in_month', count(*), min(tpep_pickup_datetime), max(tpep_pickup_datetime)
    FROM usable
    WHERE date_trunc('month', tpep_pickup_datetime)::DATE = file_month
),
spans AS (
    SELECT *, (epoch_us(last_pickup) - epoch_us(first_pickup)) // 86400000000 AS days FROM scopes
)
SELECT scope, trip_count, first_pickup, last_pickup, days AS span_days,
       (strftime(first_pickup + to_days(days::INTEGER), '%Y%m%d')::BIGINT
        - strftime(first_pickup, '%Y%m%d')::BIGINT) // 10000 AS span_years
FROM spans
