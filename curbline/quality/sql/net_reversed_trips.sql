-- Charges and reversals per file, pairing the n-th of each among equal bookings.
WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY file_month, tpep_pickup_datetime, tpep_dropoff_datetime,
                            pulocationid, dolocationid, total_amount) AS nth
    FROM trips
    WHERE isfinite(total_amount) AND total_amount <> 0
),
matched AS (
    SELECT *, count(*) OVER (
               PARTITION BY file_month, tpep_pickup_datetime, tpep_dropoff_datetime,
                            pulocationid, dolocationid, abs(total_amount), nth) = 2 AS paired
    FROM numbered
)
SELECT file_month,
       count(*) FILTER (total_amount > 0) AS charges,
       count(*) FILTER (total_amount < 0) AS reversals,
       count(*) FILTER (total_amount > 0 AND paired) AS cancelled,
       reversals - cancelled AS orphan_reversals,
       charges - cancelled AS net_trips,
       coalesce(sum(total_amount) FILTER (total_amount > 0 AND NOT paired), 0) AS net_amount
FROM matched
GROUP BY file_month
