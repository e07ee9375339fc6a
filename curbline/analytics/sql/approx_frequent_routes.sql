-- The routes with at least 0.2% of the trips that have both zones.
WITH counts AS (
    SELECT pulocationid, dolocationid, count(*) AS approx_count,
           (sum(count(*)) OVER ())::BIGINT AS total_trips
    FROM trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY 1, 2
)
SELECT * FROM counts WHERE 500 * approx_count >= total_trips
