"""Fast, sample-based demand estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.functions.numeric import Z_95
from curbline.functions.trips import pickup_hour
from curbline.operators.sampling import bernoulli_sample
from curbline.schema import PICKUP_TIME


def estimated_hourly_counts(
    trips: DataFrame, seed: int, scale_factor: int = 10
) -> DataFrame:
    """Estimate pickups for all 24 hours from a Bernoulli sample, with a 95% margin of error."""
    sample = bernoulli_sample(trips, 1 / scale_factor, seed).filter(
        F.isnotnull(PICKUP_TIME)
    )
    all_hours = trips.sparkSession.range(0, clock.HOURS_PER_DAY, numPartitions=1)
    sample_count = F.col("sampled")
    return (
        sample.select(pickup_hour(), F.lit(True).alias("drawn"))
        .union(all_hours.select(F.col("id").cast("int"), F.lit(False)))
        .groupBy("hour")
        .agg(F.count_if("drawn").alias("sampled"))
        .withColumn("est_count", sample_count * scale_factor)
        .withColumn(
            "margin", Z_95 * F.sqrt(sample_count * scale_factor * (scale_factor - 1))
        )
    )
