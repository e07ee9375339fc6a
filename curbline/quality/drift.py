"""Measure distribution drift between monthly files, e.g. after a tariff change or meter fault."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.numeric import linear_log_band
from curbline.functions.trips import duration_seconds, pickup_hour
from curbline.schema import DISTANCE, FARE, FILE_MONTH, PICKUP_ZONE, TIP

_EQUAL_BIN_COUNT = 40


def measure_file_drift(trips: DataFrame) -> DataFrame:
    """Compute each measure's drift from the previous file, for every file except the first.

    ``shifted_share`` is the total variation distance: the fraction of trips that would have to
    change bins to match the previous file's distribution. ``chance_share`` is the distance expected
    from sampling noise alone, given both files' row counts. Nulls form a separate bin.
    """
    bin_exprs = {
        "pickup_hour": pickup_hour().cast("long"),
        "pickup_zone": F.col(PICKUP_ZONE),
        "distance": linear_log_band(F.col(DISTANCE), 0.5, _EQUAL_BIN_COUNT),
        "duration": linear_log_band(F.col("seconds"), 120, _EQUAL_BIN_COUNT),
        "fare": linear_log_band(F.col(FARE), 2, _EQUAL_BIN_COUNT),
        "tip": linear_log_band(F.col(TIP), 0.5, _EQUAL_BIN_COUNT),
    }
    counts = (
        trips.withColumn("seconds", duration_seconds())
        .select(
            FILE_MONTH,
            F.posexplode(F.array(*bin_exprs.values())).alias("measure", "band"),
        )
        .groupBy("measure", FILE_MONTH, "band")
        .count()
    )
    file_window = Window.partitionBy("measure").orderBy("file_number")
    shares = (
        counts.withColumn(
            "file_number",
            F.dense_rank().over(Window.partitionBy("measure").orderBy(FILE_MONTH)),
        )
        .withColumn("rows", F.sum("count").over(file_window.rangeBetween(0, 0)))
        .withColumn(
            "rows_before", F.sum("count").over(file_window.rangeBetween(-1, -1))
        )
        .withColumn("share", F.col("count") / F.col("rows"))
    )
    prev_file_window = (
        Window.partitionBy("measure", "band")
        .orderBy("file_number")
        .rangeBetween(-1, -1)
    )
    share = F.col("share")
    variance = share * (1 - share) * (1 / F.col("rows") + 1 / F.col("rows_before"))
    return (
        shares.withColumn(
            "gain", share - F.zeroifnull(F.max(share).over(prev_file_window))
        )
        .filter(F.col("file_number") > 1)
        .groupBy(
            FILE_MONTH, F.get(F.lit(list(bin_exprs)), F.col("measure")).alias("measure")
        )
        .agg(
            F.sum(F.greatest("gain", F.lit(0))).alias("shifted_share"),
            F.sum(F.sqrt(variance / (2 * math.pi))).alias("chance_share"),
        )
    )
