-- Pickups per day in each month of the year, over the calendar months that have a file.
WITH months AS (
    SELECT files.file_month, day(last_day(files.file_month)) AS days,
           count(tpep_pickup_datetime) AS pickups
    FROM (SELECT DISTINCT file_month FROM trips) AS files
    LEFT JOIN trips ON date_trunc('month', tpep_pickup_datetime)::DATE = files.file_month
    GROUP BY files.file_month
),
rates AS (
    SELECT upper(monthname(file_month)) AS month, month(file_month)::INTEGER AS month_number,
           sum(pickups)::BIGINT AS trip_count, sum(days)::BIGINT AS covered_days,
           sum(pickups) / sum(days) AS trips_per_day
    FROM months
    GROUP BY 1, 2
)
SELECT *, trips_per_day / nullif(avg(trips_per_day) OVER (), 0) AS season_index FROM rates
