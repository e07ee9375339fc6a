-- The most trips under way on each date, from one sweep over all time.
WITH used AS (
    SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
    FROM trips
    WHERE dropoff > pickup AND dropoff <= pickup + INTERVAL 24 HOUR
),
changes AS (
    SELECT pickup AS moment, 1 AS change FROM used
    UNION ALL
    SELECT dropoff, -1 FROM used
    UNION ALL
    SELECT dropoff::DATE::TIMESTAMP, 0 FROM used
),
levels AS (
    SELECT moment::DATE AS service_date,
           (sum(sum(change)) OVER (ORDER BY moment))::BIGINT AS peak_trips, moment AS peak_at
    FROM changes
    GROUP BY moment
)
SELECT * FROM levels
WHERE peak_trips > 0
QUALIFY row_number() OVER (PARTITION BY service_date ORDER BY peak_trips DESC, peak_at) = 1
