-- The hourly speed of all usable trips beside that of the plausible ones.
WITH usable AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
          AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
          AND trip_distance IS NOT NULL AND tip_amount IS NOT NULL
),
judged AS (
    SELECT *, seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100 AS clean
    FROM usable
)
SELECT hour(tpep_pickup_datetime)::INTEGER AS hour,
       count(*) AS raw_count, count(*) FILTER (clean) AS clean_count,
       sum(trip_distance) / (sum(seconds) / 3600) AS raw_speed,
       sum(trip_distance) FILTER (clean) / (sum(seconds) FILTER (clean) / 3600) AS clean_speed,
       CASE WHEN isfinite(raw_speed) AND isfinite(clean_speed) AND raw_speed <> 0
            THEN 100 * abs(raw_speed - clean_speed) / abs(raw_speed) END AS pct_diff
FROM judged
GROUP BY 1
