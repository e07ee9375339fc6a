-- Each zone's average pickups by weekday and hour.
WITH pickups AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup
    FROM trips
    WHERE pickup IS NOT NULL AND pulocationid IS NOT NULL
),
calendar AS (
    SELECT isodow(day) AS day_of_week, count(*) AS dates
    FROM (
        SELECT unnest(generate_series(min(pickup)::DATE, max(pickup)::DATE, INTERVAL 1 DAY)) AS day
        FROM pickups
    )
    GROUP BY 1
),
counts AS (
    SELECT pulocationid, isodow(pickup)::INTEGER AS day_of_week, hour(pickup)::INTEGER AS hour,
           count(*) AS trip_count
    FROM pickups
    GROUP BY 1, 2, 3
)
SELECT counts.*, trip_count / dates AS avg_trips,
       row_number() OVER (PARTITION BY pulocationid ORDER BY trip_count DESC, day_of_week, hour) = 1
           AS is_peak
FROM counts JOIN calendar USING (day_of_week)
