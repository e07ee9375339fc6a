-- The trips whose fare is over twice or under half their route's median.
WITH priced AS (
    SELECT * FROM trips WHERE isfinite(fare_amount) AND fare_amount > 0
),
medians AS (
    SELECT pulocationid, dolocationid,
           list(fare_amount ORDER BY fare_amount)[ceil(count(*) / 2)::BIGINT] AS median_fare
    FROM priced
    GROUP BY 1, 2
    HAVING count(*) >= 20
)
SELECT tpep_pickup_datetime, pulocationid, dolocationid, fare_amount, median_fare,
       if(fare_amount > median_fare, 'high', 'low') AS verdict
FROM priced JOIN medians USING (pulocationid, dolocationid)
WHERE fare_amount > 2 * median_fare OR fare_amount < median_fare / 2
