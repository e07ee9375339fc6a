-- Each borough's gapless daily pickups, set against its recent past.
WITH boroughs AS (
    SELECT locationid, max(borough) AS borough FROM zones GROUP BY locationid
),
daily AS (
    SELECT borough, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS pickups
    FROM trips JOIN boroughs ON locationid = pulocationid
    WHERE borough IS NOT NULL AND pickup_date IS NOT NULL
    GROUP BY 1, 2
),
calendar AS (
    SELECT borough,
           unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE
               AS pickup_date
    FROM daily
    GROUP BY borough
),
series AS (
    SELECT borough, pickup_date, coalesce(pickups, 0) AS trip_count
    FROM calendar LEFT JOIN daily USING (borough, pickup_date)
)
SELECT *, avg(trip_count) OVER (past ROWS 6 PRECEDING) AS avg_7_days,
       (lag(trip_count, 7) OVER past + lag(trip_count, 14) OVER past
        + lag(trip_count, 21) OVER past + lag(trip_count, 28) OVER past) / 4 AS usual_count,
       trip_count / nullif(usual_count, 0) AS demand_ratio
FROM series
WINDOW past AS (PARTITION BY borough ORDER BY pickup_date)
