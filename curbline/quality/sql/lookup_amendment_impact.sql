-- The ids whose borough the amendments change, with the trips that start and end there.
WITH boroughs AS (
    SELECT locationid, max(borough) AS old_borough FROM zones GROUP BY locationid
),
winners AS (
    SELECT locationid, CASE WHEN retired IS NOT TRUE THEN borough END AS new_borough
    FROM zone_updates
    WHERE effective_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY locationid ORDER BY effective_at DESC, update_id DESC
    ) = 1
)
SELECT locationid, old_borough, new_borough,
       (SELECT count(*) FROM trips WHERE pulocationid = winners.locationid) AS pickups,
       (SELECT count(*) FROM trips WHERE dolocationid = winners.locationid) AS dropoffs
FROM winners LEFT JOIN boroughs USING (locationid)
WHERE old_borough IS DISTINCT FROM new_borough
