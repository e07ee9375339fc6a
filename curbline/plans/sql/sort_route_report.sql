-- Daily trips per route, numbered in key order.
WITH daily AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, pulocationid, dolocationid,
           count(*) AS trip_count
    FROM trips
    GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (
           ORDER BY pickup_date NULLS LAST, pulocationid NULLS LAST, dolocationid NULLS LAST
       ) AS row_position
FROM daily
ORDER BY row_position
