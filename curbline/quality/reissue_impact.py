"""Measure the impact of reissued monthly files on individual records and daily zone metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.trips import duration_seconds, pickup_date
from curbline.operators.comparison import Comparison
from curbline.schema import (
    AMOUNTS,
    DECLARED_COLUMNS,
    DISTANCE,
    DROPOFF_TIME,
    DROPOFF_ZONE,
    DURATION,
    FILE_MONTH,
    PICKUP_TIME,
    PICKUP_ZONE,
    TIP,
)
from curbline.warehouse.reissues import (
    get_latest_issues,
    plan_replacement,
    filter_by_issue,
)
from curbline.workspace import checkpoint

_DAILY_KEYS = ["pickup_date", PICKUP_ZONE]

# Correctable fields. Amounts count as one field because a fare or tip change also alters the total.
_FIELDS = {
    "pickup_time": [PICKUP_TIME],
    "dropoff_time": [DROPOFF_TIME],
    "distance": [DISTANCE],
    "pickup_zone": [PICKUP_ZONE],
    "dropoff_zone": [DROPOFF_ZONE],
    "amounts": AMOUNTS,
}


def find_changed_records(trips: DataFrame, reissues: DataFrame) -> DataFrame:
    """Find records whose count differs between a month's original file and its latest reissue.

    Trips have no id, so a corrected trip appears as one removed record and one added record.
    """
    _, old_trips, new_trips = plan_replacement(trips, reissues)
    record_cols = [FILE_MONTH, *DECLARED_COLUMNS]
    is_new = F.col("is_new")
    return (
        old_trips.select(*record_cols, F.lit(False).alias("is_new"))
        .unionByName(new_trips.select(*record_cols, F.lit(True).alias("is_new")))
        .groupBy(*record_cols)
        .agg(
            F.count_if(~is_new).alias("old_copies"),
            F.count_if(is_new).alias("new_copies"),
        )
        .filter(F.col("old_copies") != F.col("new_copies"))
    )


def count_field_corrections(changes: DataFrame) -> DataFrame:
    """Count the corrections among changed records, by month and field.

    A correction is a removed row and an added row that match on all other fields. Grouping by those
    fields and counting both kinds of row pairs them one-to-one without a join. Each field is
    evaluated independently; ``withdrawn`` and ``added`` are totals for the month.
    """
    other_fields = [
        F.when(F.col("field") != field, F.col(name))
        for field, names in _FIELDS.items()
        for name in names
    ]
    count_delta = F.col("new_copies") - F.col("old_copies")
    return (
        changes.withColumn("field", F.explode(F.lit(list(_FIELDS))))
        .groupBy(FILE_MONTH, "field", *other_fields)
        .agg(
            F.sum(F.greatest(-count_delta, F.lit(0))).alias("withdrawn"),
            F.sum(F.greatest(count_delta, F.lit(0))).alias("added"),
        )
        .groupBy(FILE_MONTH, "field")
        .agg(
            F.sum(F.least("withdrawn", "added")).alias("corrected"),
            *(F.sum(name).alias(name) for name in ("withdrawn", "added")),
        )
    )


def compare_daily_metrics(trips: DataFrame, reissues: DataFrame) -> Comparison:
    """Compare metrics by date and pickup zone before and after applying the reissues.

    Both sides share the trips from unchanged months, so a single aggregation computes both.
    """
    latest_issues = get_latest_issues(reissues)
    is_unchanged = ~F.col(FILE_MONTH).isin(list(latest_issues))
    reissued_trips = filter_by_issue(reissues, latest_issues).select(*trips.columns)
    flagged_trips = trips.withColumns(
        {"before": F.lit(True), "after": is_unchanged}
    ).unionByName(
        reissued_trips.withColumns({"before": F.lit(False), "after": F.lit(True)})
    )
    sides = ["before", "after"]
    metrics = checkpoint(
        flagged_trips.select(
            pickup_date(), PICKUP_ZONE, duration_seconds().alias(DURATION), TIP, *sides
        )
        .groupBy(*_DAILY_KEYS)
        .agg(*map(_daily_metrics, sides))
    )
    before, after = (
        metrics.select(*_DAILY_KEYS, f"{side}.*").filter(F.col("trip_count") > 0)
        for side in sides
    )
    return Comparison(before, after, _DAILY_KEYS)


def _daily_metrics(side: str) -> Column:
    """Aggregate trips flagged by the column named in ``side`` into a struct of the same name."""
    return F.struct(
        F.count_if(side).alias("trip_count"),
        F.sum(F.when(F.col(side), F.col(DURATION))).alias("total_seconds"),
        F.max(F.when(F.col(side), F.col(TIP))).alias("max_tip"),
    ).alias(side)
