-- Monthly trips and tips by the borough in force at each pickup.
WITH boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
),
changes AS (
    SELECT * FROM zone_updates
    WHERE effective_at IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY locationid, effective_at)
)
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
       CASE WHEN update_id IS NULL THEN boroughs.borough
            WHEN retired IS NOT TRUE THEN changes.borough END AS borough,
       count(*) AS trip_count, avg(tip_amount) AS avg_tips
FROM trips
ASOF LEFT JOIN changes
    ON changes.locationid = pulocationid AND tpep_pickup_datetime >= effective_at
LEFT JOIN boroughs ON boroughs.locationid = pulocationid
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2
