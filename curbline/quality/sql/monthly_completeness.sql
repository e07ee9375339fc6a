-- Each month's trips so far, and those expected once its late trips have arrived.
WITH dated AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, file_month,
           datediff('month', pickup_month, file_month) AS delay
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
),
months AS (
    SELECT pickup_month, count(*) AS trip_count, count(*) FILTER (delay > 0) AS late_trips,
           datediff('month', pickup_month, (SELECT max(file_month) FROM dated)) AS age
    FROM dated
    GROUP BY pickup_month
    HAVING bool_or(delay = 0)
),
rates AS (
    SELECT delay,
           count(*) / (SELECT sum(trip_count - late_trips) FROM months WHERE age >= delay) AS rate
    FROM dated
    WHERE delay > 0 AND pickup_month IN (SELECT pickup_month FROM months)
    GROUP BY delay
)
SELECT pickup_month, trip_count, late_trips,
       trip_count + (trip_count - late_trips)
           * (SELECT coalesce(sum(rate), 0) FROM rates WHERE delay > age) AS expected_trips
FROM months
