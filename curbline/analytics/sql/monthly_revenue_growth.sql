-- Monthly takings per borough against those of a year before.
WITH boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
),
monthly AS (
    SELECT borough, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           count(*) AS trip_count, round(sum(fare_amount), 2) AS fares,
           round(sum(tip_amount), 2) AS tips, round(sum(total_amount), 2) AS takings
    FROM trips JOIN boroughs ON locationid = pulocationid
    WHERE borough IS NOT NULL AND pickup_month IS NOT NULL
      AND isfinite(fare_amount) AND isfinite(tip_amount) AND isfinite(total_amount)
    GROUP BY 1, 2
)
SELECT later.*, earlier.takings AS prior_takings,
       CASE WHEN earlier.takings > 0 THEN later.takings / earlier.takings END AS growth_ratio
FROM monthly later
LEFT JOIN monthly earlier ON earlier.borough = later.borough
                         AND earlier.pickup_month + INTERVAL 12 MONTH = later.pickup_month
