-- The trips once each reissued month holds its highest issue.
WITH current_issues AS (
    SELECT * FROM trip_reissues QUALIFY issue_no = max(issue_no) OVER (PARTITION BY file_month)
)
SELECT file_month, issue_no,
       tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pulocationid, dolocationid,
       fare_amount, tip_amount, total_amount
FROM current_issues
UNION ALL
SELECT file_month, 1,
       tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pulocationid, dolocationid,
       fare_amount, tip_amount, total_amount
FROM trips
WHERE file_month NOT IN (SELECT file_month FROM trip_reissues)
