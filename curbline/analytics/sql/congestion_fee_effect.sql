-- The yearly change in zones whose pickups pay the fee, against the change in all other zones.
WITH periods AS (
    SELECT 'after' AS period, pulocationid, trip_distance, cbd_congestion_fee <> 0 AS paid,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips_recent
    UNION ALL
    SELECT 'before', pulocationid, trip_distance, NULL,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000
    FROM trips
    WHERE (file_month + INTERVAL 1 YEAR)::DATE IN (SELECT file_month FROM trips_recent)
),
plausible AS (
    SELECT *, coalesce(avg(paid::INTEGER) OVER (PARTITION BY pulocationid) > 0.5, false) AS charged
    FROM periods
    WHERE seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100
      AND pulocationid IS NOT NULL
),
figures AS (
    SELECT period, charged, unnest(['trip_count', 'avg_miles', 'avg_speed']) AS measure,
           unnest([count(*), avg(trip_distance), 3600 * sum(trip_distance) / sum(seconds)]) AS figure
    FROM plausible
    GROUP BY period, charged
)
SELECT measure,
       max(figure) FILTER (charged AND period = 'before') AS charged_before,
       max(figure) FILTER (charged AND period = 'after') AS charged_after,
       max(figure) FILTER (NOT charged AND period = 'before') AS other_before,
       max(figure) FILTER (NOT charged AND period = 'after') AS other_after,
       100 * (charged_after / charged_before / (other_after / other_before) - 1) AS effect_pct
FROM figures
GROUP BY measure
