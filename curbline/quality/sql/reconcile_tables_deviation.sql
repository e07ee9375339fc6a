-- The mean absolute percent deviation of each daily zone figure.
WITH current_issues AS (
    SELECT * FROM trip_reissues QUALIFY issue_no = max(issue_no) OVER (PARTITION BY file_month)
),
reissued AS (
    SELECT * FROM trips WHERE file_month NOT IN (SELECT file_month FROM trip_reissues)
    UNION ALL BY NAME
    SELECT * FROM current_issues
),
baseline AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, pulocationid, count(*) AS trip_count,
           sum((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000)::BIGINT
               AS total_seconds,
           max(tip_amount) AS max_tip
    FROM trips GROUP BY 1, 2
),
other AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, pulocationid, count(*) AS trip_count,
           sum((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000)::BIGINT
               AS total_seconds,
           max(tip_amount) AS max_tip
    FROM reissued GROUP BY 1, 2
),
pairs AS (
    SELECT coalesce(b.pickup_date, o.pickup_date) AS pickup_date,
           coalesce(b.pulocationid, o.pulocationid) AS pulocationid,
           CASE WHEN o.trip_count IS NULL THEN 'only_baseline'
                WHEN b.trip_count IS NULL THEN 'only_other'
                WHEN b.trip_count <> o.trip_count
                     OR b.total_seconds IS DISTINCT FROM o.total_seconds
                     OR b.max_tip IS DISTINCT FROM o.max_tip THEN 'changed'
                ELSE 'equal' END AS status,
           b.trip_count AS baseline_trip_count, o.trip_count AS other_trip_count,
           b.total_seconds AS baseline_total_seconds, o.total_seconds AS other_total_seconds,
           b.max_tip AS baseline_max_tip, o.max_tip AS other_max_tip
    FROM baseline b
    FULL JOIN other o ON b.pickup_date IS NOT DISTINCT FROM o.pickup_date
                     AND b.pulocationid IS NOT DISTINCT FROM o.pulocationid
),
cells AS (
    SELECT unnest(['trip_count', 'total_seconds', 'max_tip']) AS measure,
           unnest([baseline_trip_count, baseline_total_seconds, baseline_max_tip]) AS earlier,
           unnest([other_trip_count, other_total_seconds, other_max_tip]) AS later
    FROM pairs
)
SELECT measure, count(*) AS compared,
       avg(100 * abs(earlier - later) / abs(earlier)) AS mean_pct_deviation
FROM cells
WHERE isfinite(earlier) AND isfinite(later) AND earlier <> 0
GROUP BY measure
