-- Exact percentiles of each route's durations.
WITH plausible AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips
    WHERE seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100
),
routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trip_count,
           list(seconds ORDER BY seconds) AS durations
    FROM plausible
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY 1, 2
)
SELECT pulocationid, dolocationid, trip_count,
       durations[ceil(50 * trip_count / 100)::BIGINT] AS p50_seconds,
       durations[ceil(90 * trip_count / 100)::BIGINT] AS p90_seconds,
       durations[ceil(95 * trip_count / 100)::BIGINT] AS p95_seconds,
       p95_seconds / p50_seconds AS delay_ratio
FROM routes
