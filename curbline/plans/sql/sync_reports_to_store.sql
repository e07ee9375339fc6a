-- Daily trips per pickup zone after the reissues, and whether each month's file had to change.
WITH editions AS (
    SELECT 1 AS edition, * FROM trips
    UNION ALL
    SELECT 2, * FROM trips WHERE file_month NOT IN (SELECT file_month FROM trip_reissues)
    UNION ALL
    SELECT 2, * EXCLUDE (issue_no) FROM trip_reissues
    QUALIFY issue_no = max(issue_no) OVER (PARTITION BY file_month)
),
lines AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m.csv') AS file_name,
           tpep_pickup_datetime::DATE AS pickup_date, pulocationid,
           count(*) FILTER (edition = 1) AS first_count, count(*) FILTER (edition = 2) AS trip_count
    FROM editions
    WHERE COLUMNS('datetime|trip_distance|locationid|tip_amount') IS NOT NULL
    GROUP BY ALL
)
SELECT file_name, pickup_date, pulocationid, trip_count,
       CASE WHEN bool_and(first_count = trip_count) OVER (PARTITION BY file_name) THEN 1 ELSE 2 END
           AS edition
FROM lines
QUALIFY trip_count > 0
