-- Travel time by pickup borough and hour against the pace before 6:00 of the same route, or else
-- of the same pair of boroughs, or else of the city.
WITH boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
),
plausible AS (
    SELECT pulocationid, dolocationid, trip_distance AS miles, a.borough, b.borough AS destination,
           hour(tpep_pickup_datetime)::INTEGER AS hour,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM trips
    LEFT JOIN boroughs a ON a.locationid = pulocationid
    LEFT JOIN boroughs b ON b.locationid = dolocationid
    WHERE seconds BETWEEN 60 AND 10800 AND miles > 0 AND miles <= 100
      AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
),
routes AS (
    SELECT pulocationid, dolocationid, sum(seconds) / sum(miles) AS route_pace
    FROM plausible WHERE hour < 6 GROUP BY 1, 2 HAVING count(*) >= 5
),
pairs AS (
    SELECT borough AS origin, destination AS target, sum(seconds) / sum(miles) AS pair_pace
    FROM plausible WHERE hour < 6 GROUP BY 1, 2 HAVING count(*) >= 5
),
paced AS (
    SELECT *, miles * coalesce(
               route_pace, pair_pace, (SELECT sum(seconds) / sum(miles) FROM plausible WHERE hour < 6)
           ) AS free_seconds
    FROM plausible
    LEFT JOIN routes USING (pulocationid, dolocationid)
    LEFT JOIN pairs ON origin IS NOT DISTINCT FROM borough AND target IS NOT DISTINCT FROM destination
)
SELECT borough, hour, count(*) AS trip_count,
       sum(seconds) / sum(free_seconds) AS travel_time_index,
       sum(seconds - free_seconds) / 3600 AS delay_hours,
       count(*) FILTER (route_pace IS NULL AND pair_pace IS NOT NULL) AS borough_pace_trips,
       count(*) FILTER (route_pace IS NULL AND pair_pace IS NULL) AS city_pace_trips
FROM paced
GROUP BY 1, 2
