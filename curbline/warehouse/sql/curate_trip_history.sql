-- The usable records of all layouts and current issues, each once, without reversed charges.
WITH history AS (
    SELECT file_month,
           CASE WHEN regexp_full_match(tpep_pickup_datetime, ' *\d{4}(-\d\d){2} \d\d(:\d\d){2} *')
                 AND tpep_pickup_datetime NOT LIKE '%0000-%'
                THEN try_strptime(trim(tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S')
           END AS tpep_pickup_datetime,
           CASE WHEN regexp_full_match(tpep_dropoff_datetime, ' *\d{4}(-\d\d){2} \d\d(:\d\d){2} *')
                 AND tpep_dropoff_datetime NOT LIKE '%0000-%'
                THEN try_strptime(trim(tpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S')
           END AS tpep_dropoff_datetime,
           trip_distance::DOUBLE AS trip_distance,
           try_cast(trunc(pulocationid) AS BIGINT) AS pulocationid,
           try_cast(trunc(dolocationid) AS BIGINT) AS dolocationid,
           fare_amount, tip_amount, total_amount
    FROM trips_early
    UNION ALL
    SELECT file_month, tpep_pickup_datetime, tpep_dropoff_datetime,
           trip_distance, pulocationid, dolocationid, fare_amount, tip_amount, total_amount
    FROM trips
    UNION ALL
    SELECT file_month, make_timestamp(epoch_us(tpep_pickup_datetime)),
           make_timestamp(epoch_us(tpep_dropoff_datetime)),
           trip_distance, pulocationid, dolocationid, fare_amount, tip_amount, total_amount
    FROM trips_recent
),
current_rows AS (
    SELECT * FROM history WHERE file_month NOT IN (SELECT file_month FROM trip_reissues)
    UNION ALL
    SELECT file_month, tpep_pickup_datetime, tpep_dropoff_datetime,
           trip_distance, pulocationid, dolocationid, fare_amount, tip_amount, total_amount
    FROM trip_reissues
    QUALIFY issue_no = max(issue_no) OVER (PARTITION BY file_month)
),
charges AS (
    SELECT min(file_month) AS file_month, * EXCLUDE (file_month), count(*) AS copies
    FROM current_rows
    WHERE coalesce(total_amount, fare_amount, 0) >= 0
    GROUP BY ALL
),
reversed AS (
    SELECT * EXCLUDE (file_month) REPLACE (
        -fare_amount AS fare_amount, -tip_amount AS tip_amount, -total_amount AS total_amount
    )
    FROM current_rows
    WHERE coalesce(total_amount, fare_amount) < 0
),
reversals AS (
    SELECT *, false AS left_over FROM reversed
    UNION ALL
    SELECT *, true FROM (FROM reversed EXCEPT SELECT * EXCLUDE (file_month, copies) FROM charges)
),
cancelled AS (
    SELECT c.*
    FROM charges AS c, unnest([c.tpep_pickup_datetime, c.tpep_dropoff_datetime]) AS times(moment)
    JOIN reversals AS r ON moment = coalesce(r.tpep_pickup_datetime, r.tpep_dropoff_datetime)
    WHERE coalesce(r.tpep_pickup_datetime = c.tpep_pickup_datetime, left_over)
      AND coalesce(r.tpep_dropoff_datetime = c.tpep_dropoff_datetime, left_over)
      AND coalesce(r.trip_distance = c.trip_distance, left_over)
      AND coalesce(r.pulocationid = c.pulocationid, left_over)
      AND coalesce(r.dolocationid = c.dolocationid, left_over)
      AND coalesce(r.tip_amount = c.tip_amount, left_over)
      AND coalesce(r.fare_amount = c.fare_amount,
                   left_over OR r.fare_amount IS NOT DISTINCT FROM c.fare_amount)
      AND coalesce(r.total_amount = c.total_amount,
                   left_over OR r.total_amount IS NOT DISTINCT FROM c.total_amount)
)
FROM charges WHERE COLUMNS(* EXCLUDE (fare_amount, total_amount)) IS NOT NULL
EXCEPT
FROM cancelled
