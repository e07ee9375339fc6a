-- Distinct rides at the finest place, and then the shortest period, in which five fall together.
WITH boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
),
rides AS (
    SELECT DISTINCT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
           pulocationid AS origin, dolocationid AS destination
    FROM trips
    WHERE pickup IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
    QUALIFY dropoff IS NOT NULL OR count(dropoff) OVER (PARTITION BY pickup, origin, destination) = 0
),
by_zone AS (
    SELECT pickup::DATE AS day, origin, destination,
           a.borough AS from_borough, b.borough AS to_borough,
           count(*) OVER (PARTITION BY pickup::DATE, origin, destination) >= 5 AS names_zones
    FROM rides
    LEFT JOIN boroughs a ON a.locationid = origin
    LEFT JOIN boroughs b ON b.locationid = destination
),
by_borough AS (
    SELECT *, names_zones OR (from_borough IS NOT NULL AND to_borough IS NOT NULL AND count(*) OVER (
        PARTITION BY day, from_borough, to_borough, names_zones
    ) >= 5) AS names_boroughs
    FROM by_zone
),
by_day AS (
    SELECT *, count(*) OVER (PARTITION BY day, names_boroughs) >= 5 AS daily FROM by_borough
),
by_month AS (
    SELECT *, count(*) OVER (PARTITION BY date_trunc('month', day), daily) >= 5 AS monthly
    FROM by_day
),
by_year AS (
    SELECT *, count(*) OVER (PARTITION BY year(day), monthly) >= 5 AS yearly FROM by_month
)
SELECT (CASE WHEN daily THEN day WHEN monthly THEN date_trunc('month', day)
             WHEN yearly THEN date_trunc('year', day) END)::DATE AS pickup_date,
       CASE WHEN daily THEN 'day' WHEN monthly THEN 'month' WHEN yearly THEN 'year' ELSE 'all' END
           AS period,
       CASE WHEN names_boroughs THEN from_borough END AS pickup_borough,
       CASE WHEN names_boroughs THEN to_borough END AS destination_borough,
       CASE WHEN names_zones THEN origin END AS pulocationid,
       CASE WHEN names_zones THEN destination END AS dolocationid,
       CASE WHEN names_zones THEN 'zone' WHEN names_boroughs THEN 'borough' ELSE 'city' END AS detail,
       count(*) AS trip_count
FROM by_year
GROUP BY ALL
HAVING count(*) >= 5
