-- Tips by destination borough and payment type.
WITH boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
)
SELECT borough AS destination_borough, payment_type, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY borough) AS borough_share,
       count(*) FILTER (tip_amount > 0) / count(*) AS tipped_share,
       avg(tip_amount) AS avg_tips, 100 * sum(tip_amount) / sum(fare_amount) AS tip_pct
FROM trips JOIN boroughs ON locationid = dolocationid
WHERE borough IS NOT NULL
  AND isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount) AND tip_amount >= 0
GROUP BY borough, payment_type
