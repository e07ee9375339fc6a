-- The withdrawn and added rows of each reissued month that pair up by differing in one field.
WITH current_issues AS (
    SELECT * FROM trip_reissues QUALIFY issue_no = max(issue_no) OVER (PARTITION BY file_month)
),
both_issues AS (
    SELECT *, -1 AS weight FROM trips WHERE file_month IN (SELECT file_month FROM trip_reissues)
    UNION ALL BY NAME
    SELECT *, 1 AS weight FROM current_issues
),
changes AS (
    SELECT file_month, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time,
           trip_distance AS distance, pulocationid AS pickup_zone, dolocationid AS dropoff_zone,
           [fare_amount, tip_amount, total_amount] AS amounts, sum(weight) AS surplus
    FROM both_issues
    GROUP BY ALL
    HAVING surplus <> 0
),
alike AS (
    SELECT file_month, field,
           sum(greatest(-surplus, 0)) AS withdrawn, sum(greatest(surplus, 0)) AS added
    FROM changes,
         unnest(['pickup_time', 'dropoff_time', 'distance', 'pickup_zone', 'dropoff_zone',
                 'amounts']) AS fields(field)
    GROUP BY file_month, field,
             CASE WHEN field <> 'pickup_time' THEN pickup_time END,
             CASE WHEN field <> 'dropoff_time' THEN dropoff_time END,
             CASE WHEN field <> 'distance' THEN distance END,
             CASE WHEN field <> 'pickup_zone' THEN pickup_zone END,
             CASE WHEN field <> 'dropoff_zone' THEN dropoff_zone END,
             CASE WHEN field <> 'amounts' THEN amounts END
)
SELECT file_month, field, sum(least(withdrawn, added))::BIGINT AS corrected,
       sum(withdrawn)::BIGINT AS withdrawn, sum(added)::BIGINT AS added
FROM alike
GROUP BY 1, 2
