-- The ten busiest routes out of each borough in each year.
WITH boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
),
counts AS (
    SELECT borough, year(tpep_pickup_datetime)::INTEGER AS pickup_year, pulocationid, dolocationid,
           count(*) AS trip_count
    FROM trips JOIN boroughs ON locationid = pulocationid
    WHERE borough IS NOT NULL AND pickup_year IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT borough, pickup_year,
       (row_number() OVER (PARTITION BY borough, pickup_year
                           ORDER BY trip_count DESC, pulocationid, dolocationid))::INTEGER
           AS route_rank,
       pulocationid, dolocationid, trip_count
FROM counts
QUALIFY route_rank <= 10
