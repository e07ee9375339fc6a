-- The total variation distance of each measure between each monthly file and the one before.
WITH measures AS (
    SELECT file_month, trip_distance / 0.5 AS distance, fare_amount / 2 AS fare,
           tip_amount / 0.5 AS tip,
           ((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000) / 120
               AS duration
    FROM trips
),
sizes AS (
    SELECT file_month, measure, widths,
           floor(CASE WHEN abs(widths) < 40 THEN abs(widths)
                      WHEN isfinite(widths) THEN 40 + 10 * ln(abs(widths) / 40)
                      WHEN widths IS NOT NULL THEN 1e9 END)::BIGINT AS size
    FROM measures UNPIVOT INCLUDE NULLS (widths FOR measure IN (distance, duration, fare, tip))
),
bands AS (
    SELECT file_month, measure, CASE WHEN widths < 0 THEN -1 - size ELSE size END AS band FROM sizes
    UNION ALL
    SELECT file_month, 'pickup_hour', hour(tpep_pickup_datetime) FROM trips
    UNION ALL
    SELECT file_month, 'pickup_zone', pulocationid FROM trips
),
files AS (
    SELECT file_month, count(*) AS size,
           lag(file_month) OVER (ORDER BY file_month) AS month_before,
           lag(count(*)) OVER (ORDER BY file_month) AS size_before
    FROM trips
    GROUP BY file_month
),
shares AS (
    SELECT file_month, month_before, size, size_before, measure, band, count(*) / size AS share
    FROM bands JOIN files USING (file_month)
    GROUP BY file_month, month_before, size, size_before, measure, band
)
SELECT this.file_month, this.measure,
       1 - sum(least(this.share, coalesce(earlier.share, 0))) AS shifted_share,
       sum(sqrt(this.share * (1 - this.share) * (1 / this.size + 1 / this.size_before) / 2 / pi()))
           AS chance_share
FROM shares AS this
LEFT JOIN shares AS earlier
  ON earlier.file_month = this.month_before AND earlier.measure = this.measure
 AND earlier.band IS NOT DISTINCT FROM this.band
WHERE this.month_before IS NOT NULL
GROUP BY 1, 2
