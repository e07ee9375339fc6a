-- The ids at either end of a trip that no lookup row has.
WITH trip_ends AS (
    SELECT 'pickup' AS side, pulocationid AS locationid, file_month FROM trips
    UNION ALL
    SELECT 'dropoff', dolocationid, file_month FROM trips
)
SELECT side, locationid, count(*) AS trip_count,
       count(*) / (SELECT count(*) FROM trips) AS trip_share,
       min(file_month) AS first_file, max(file_month) AS last_file
FROM trip_ends ANTI JOIN zones USING (locationid)
GROUP BY side, locationid
