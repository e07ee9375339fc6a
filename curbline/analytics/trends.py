"""Demand and revenue trends. Windows run on date, month or hour aggregates, never on raw trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.functions.numeric import is_finite, truncated_quotient
from curbline.functions.trips import all_present, pickup_date, pickup_hour, pickup_month
from curbline.operators.totals import count_trips
from curbline.operators.zones import with_borough
from curbline.schema import FARE, FILE_MONTH, PICKUP_TIME, PICKUP_ZONE, TIP, TOTAL
from curbline.workspace import checkpoint

USUAL_WEEKS = 4


def typical_week(trips: DataFrame) -> DataFrame:
    """Return average pickups by zone, weekday and hour, and flag each zone's peak.

    The denominator counts every occurrence of the weekday in the period, even those with no trips.
    """
    weekday = clock.day_of_week(pickup_date()).alias("day_of_week")
    counts = checkpoint(
        trips.filter(all_present(PICKUP_TIME, PICKUP_ZONE))
        .groupBy(PICKUP_ZONE, weekday, pickup_hour())
        .agg(
            F.count("*").alias("trip_count"),
            F.min(PICKUP_TIME).cast("date").alias("first_date"),
            F.max(PICKUP_TIME).cast("date").alias("last_date"),
        )
    )
    day_counts = counts.agg(
        _dates_per_weekday(F.min("first_date"), F.max("last_date"))
    ).scalar()
    window = Window.partitionBy(PICKUP_ZONE).orderBy(
        F.desc("trip_count"), "day_of_week", "hour"
    )
    return counts.drop("first_date", "last_date").withColumns(
        {
            "avg_trips": F.col("trip_count")
            / F.element_at(day_counts, F.col("day_of_week")),
            "is_peak": F.row_number().over(window) == 1,
        }
    )


def _dates_per_weekday(start: Column, end: Column) -> Column:
    """Return an array of weekday counts, Monday first, from ``start`` to ``end`` inclusive."""
    week = F.lit(clock.DAYS_PER_WEEK)

    def count_occurrences(weekday: Column) -> Column:
        days_to_first = F.pmod(weekday - clock.day_of_week(start), week)
        return truncated_quotient(F.datediff(end, start) - days_to_first + week, week)

    return F.transform(F.sequence(F.lit(1), week), count_occurrences)


def daily_trend(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return gap-filled daily pickup counts per borough, with a rolling average and a baseline.

    ``demand_ratio`` compares each date with the same weekday's mean over the previous four weeks.
    """
    by_zone = count_trips(
        trips.filter(F.isnotnull(PICKUP_TIME)), PICKUP_ZONE, pickup_date()
    )
    daily = (
        with_borough(by_zone, zones, PICKUP_ZONE)
        .groupBy("borough", "pickup_date")
        .agg(F.sum("trip_count").alias("trip_count"))
    )
    window = Window.partitionBy("borough").orderBy("pickup_date")
    count = F.col("trip_count")

    # Fill gaps by exploding each row into its own date plus any missing dates before the next row.
    days_to_next = F.datediff(F.lead("pickup_date").over(window), "pickup_date")
    gap_filled = (
        daily.withColumn("quiet_days", F.zeroifnull(days_to_next - 1))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .select(
            "borough",
            F.date_add("pickup_date", "offset").alias("pickup_date"),
            F.when(F.col("offset") == 0, count).otherwise(0).alias("trip_count"),
        )
    )
    lagged_counts = [
        F.lag(count, weeks * clock.DAYS_PER_WEEK).over(window)
        for weeks in range(1, USUAL_WEEKS + 1)
    ]
    return gap_filled.withColumns(
        {
            "avg_7_days": F.avg(count).over(
                window.rowsBetween(1 - clock.DAYS_PER_WEEK, 0)
            ),
            "usual_count": sum(lagged_counts) / USUAL_WEEKS,
        }
    ).withColumn("demand_ratio", F.try_divide(count, "usual_count"))


def seasonal_demand(trips: DataFrame) -> DataFrame:
    """Return average daily pickups by month of year, with a ``season_index`` centered on 1.

    The monthly report divides by whole years, which inflates any month that appears in the files
    once more than the others. This function divides by the number of days in the calendar months
    that have a source file, and excludes pickups dated outside those months.
    """
    stacked_months = F.stack(
        F.lit(2),
        *(F.col("pickup_month"), F.col("trip_count"), F.lit(False)),
        *(F.col(FILE_MONTH), F.lit(0).cast("long"), F.lit(True)),
    )
    rate = F.col("trips_per_day")
    return (
        count_trips(trips, pickup_month(), FILE_MONTH)
        .select(stacked_months.alias("first_day", "trip_count", "has_file"))
        .groupBy("first_day")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.bool_or("has_file").alias("has_file"),
        )
        .filter("has_file")
        .groupBy(F.month("first_day").alias("month_number"))
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum(F.dayofmonth(F.last_day("first_day"))).alias("covered_days"),
        )
        .withColumn("trips_per_day", F.col("trip_count") / F.col("covered_days"))
        .withColumn(
            "season_index", F.try_divide(rate, F.avg(rate).over(Window.partitionBy()))
        )
        .select(clock.month_name(F.col("month_number")).alias("month"), "*")
        .orderBy("month_number")
    )


def revenue_growth(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum fares, tips and total revenue by pickup borough and month, with year-over-year growth."""
    amounts = {"fares": FARE, "tips": TIP, "takings": TOTAL}
    has_finite_amounts = (
        is_finite(F.col(FARE)) & is_finite(F.col(TIP)) & is_finite(F.col(TOTAL))
    )
    by_zone = (
        trips.filter(F.isnotnull(PICKUP_TIME) & has_finite_amounts)
        .groupBy(PICKUP_ZONE, pickup_month())
        .agg(
            F.count("*").alias("trip_count"),
            *(F.sum(amount).alias(name) for name, amount in amounts.items()),
        )
    )
    month = clock.month_index(F.col("pickup_month"))
    prior_year_window = (
        Window.partitionBy("borough").orderBy(month).rangeBetween(-12, -12)
    )
    prior_revenue = F.col("prior_takings")
    return (
        with_borough(by_zone, zones, PICKUP_ZONE)
        .groupBy("borough", "pickup_month")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            *(F.round(F.sum(name), 2).alias(name) for name in amounts),
        )
        .withColumn("prior_takings", F.max("takings").over(prior_year_window))
        .withColumn(
            "growth_ratio", F.when(prior_revenue > 0, F.col("takings") / prior_revenue)
        )
    )
