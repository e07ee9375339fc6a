-- Mean tips by destination borough, as recorded and if cash payers tip like card payers.
WITH boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
),
rated AS (
    SELECT borough, fare_amount, tip_amount, payment_type = 2 AND tip_amount = 0 AS unrecorded,
           coalesce(
               sum(tip_amount) FILTER (payment_type = 1) OVER same_band
                   / sum(fare_amount) FILTER (payment_type = 1) OVER same_band,
               sum(tip_amount) FILTER (payment_type = 1) OVER same_borough
                   / sum(fare_amount) FILTER (payment_type = 1) OVER same_borough,
               0
           ) AS card_rate
    FROM trips JOIN boroughs ON locationid = dolocationid
    WHERE borough IS NOT NULL
      AND isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount) AND tip_amount >= 0
    WINDOW same_band AS (
               PARTITION BY borough, floor(
                   CASE WHEN fare_amount < 100 THEN fare_amount / 10
                        ELSE 10 + 10 * ln(fare_amount / 100) END
               )
           ),
           same_borough AS (PARTITION BY borough)
)
SELECT borough AS destination_borough, count(*) AS trip_count,
       count(*) FILTER (unrecorded) AS unrecorded_tips, avg(tip_amount) AS avg_tips,
       avg(CASE WHEN unrecorded THEN fare_amount * card_rate ELSE tip_amount END) AS est_avg_tips
FROM rated
GROUP BY borough
