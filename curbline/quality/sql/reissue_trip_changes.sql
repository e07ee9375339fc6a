-- The records whose number of copies a month's highest issue changes.
WITH current_issues AS (
    SELECT * FROM trip_reissues QUALIFY issue_no = max(issue_no) OVER (PARTITION BY file_month)
),
both_issues AS (
    SELECT *, false AS is_new FROM trips WHERE file_month IN (SELECT file_month FROM trip_reissues)
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM current_issues
)
SELECT file_month,
       tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pulocationid, dolocationid,
       fare_amount, tip_amount, total_amount,
       count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
FROM both_issues
GROUP BY ALL
HAVING old_copies <> new_copies
