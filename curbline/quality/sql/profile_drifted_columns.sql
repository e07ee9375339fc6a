-- Nulls, failed conversions, distinct values and extremes by layout and column.
WITH converted AS (
    SELECT 'trips_early' AS source_table,
           [tpep_pickup_datetime IS NULL, tpep_dropoff_datetime IS NULL,
            pulocationid IS NULL, dolocationid IS NULL, trip_distance IS NULL,
            fare_amount IS NULL, tip_amount IS NULL, total_amount IS NULL] AS was_null,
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
    SELECT 'trips',
           [tpep_pickup_datetime IS NULL, tpep_dropoff_datetime IS NULL,
            pulocationid IS NULL, dolocationid IS NULL, trip_distance IS NULL,
            fare_amount IS NULL, tip_amount IS NULL, total_amount IS NULL] AS was_null,
           tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pulocationid, dolocationid,
           fare_amount, tip_amount, total_amount
    FROM trips
    UNION ALL
    SELECT 'trips_recent',
           [tpep_pickup_datetime IS NULL, tpep_dropoff_datetime IS NULL,
            pulocationid IS NULL, dolocationid IS NULL, trip_distance IS NULL,
            fare_amount IS NULL, tip_amount IS NULL, total_amount IS NULL] AS was_null,
           make_timestamp(epoch_us(tpep_pickup_datetime)) AS tpep_pickup_datetime,
           make_timestamp(epoch_us(tpep_dropoff_datetime)) AS tpep_dropoff_datetime,
           trip_distance, pulocationid, dolocationid, fare_amount, tip_amount, total_amount
    FROM trips_recent
),
cells AS (
    SELECT source_table, unnest(was_null) AS was_null,
           unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'pulocationid', 'dolocationid',
                   'trip_distance', 'fare_amount', 'tip_amount', 'total_amount']) AS column_name,
           unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment,
           unnest([NULL, NULL, pulocationid, dolocationid]) AS id,
           unnest([NULL, NULL, NULL, NULL, trip_distance, fare_amount, tip_amount, total_amount])
               AS amount
    FROM converted
),
every_column AS (
    SELECT source_table,
           unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'pulocationid', 'dolocationid',
                   'trip_distance', 'fare_amount', 'tip_amount', 'total_amount']) AS column_name
    FROM (VALUES ('trips_early'), ('trips'), ('trips_recent')) AS layouts (source_table)
)
SELECT source_table, column_name, count(was_null) AS row_count,
       count(*) FILTER (was_null) AS null_count,
       row_count - null_count - count(moment) - count(id) - count(amount) AS failed_count,
       count(DISTINCT moment) + count(DISTINCT id) + count(DISTINCT amount) AS distinct_count,
       min(moment) AS min_time, max(moment) AS max_time,
       coalesce(min(id), min(amount) FILTER (NOT isnan(amount))) AS min_number,
       coalesce(max(id), max(amount) FILTER (NOT isnan(amount))) AS max_number
FROM every_column LEFT JOIN cells USING (source_table, column_name)
GROUP BY 1, 2
