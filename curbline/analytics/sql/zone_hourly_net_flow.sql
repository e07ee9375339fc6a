-- Drop-offs minus pickups for every zone and hour.
WITH used AS (
    SELECT * FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
),
trip_ends AS (
    SELECT pulocationid AS locationid, hour(tpep_pickup_datetime) AS hour, -1 AS flow FROM used
    UNION ALL
    SELECT dolocationid, hour(tpep_dropoff_datetime), 1 FROM used
),
grid AS (
    SELECT locationid, unnest(range(24))::INTEGER AS hour FROM trip_ends GROUP BY locationid
),
flows AS (
    SELECT grid.locationid, grid.hour,
           count(*) FILTER (flow < 0) AS pickups, count(*) FILTER (flow > 0) AS dropoffs,
           dropoffs - pickups AS net_flow
    FROM grid LEFT JOIN trip_ends USING (locationid, hour)
    GROUP BY 1, 2
)
SELECT *, (sum(net_flow) OVER (PARTITION BY locationid ORDER BY hour))::BIGINT AS running_net
FROM flows
