-- Hourly speed after ten passes that each remove the trips beyond three deviations.
WITH RECURSIVE passes AS (
    SELECT 0 AS pass, hour(tpep_pickup_datetime)::INTEGER AS hour, trip_distance,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds,
           3600 * trip_distance / seconds AS speed
    FROM trips
    WHERE isfinite(trip_distance) AND trip_distance > 0 AND seconds >= 1
    UNION ALL
    SELECT pass + 1, hour, trip_distance, seconds, speed
    FROM passes
    WHERE pass < 10
    WINDOW peers AS (PARTITION BY hour)
    QUALIFY abs(speed - avg(speed) OVER peers)
            <= 3 * stddev_pop(speed) OVER peers + 1e-12 * avg(speed) OVER peers
),
sizes AS (
    SELECT hour, pass, count(*) AS kept, 3600 * sum(trip_distance) / sum(seconds) AS avg_speed
    FROM passes
    GROUP BY hour, pass
)
SELECT hour, max(kept) AS start_count, min(kept) AS kept_count,
       (count(DISTINCT kept) - 1)::INTEGER AS rounds, arg_max(avg_speed, pass) AS avg_speed
FROM sizes
GROUP BY hour
