"""Build the curated trip table by removing duplicates, unusable records and reversed charges."""

import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.lookup import Lookup
from curbline.operators.validation import filter_usable_trips
from curbline.schema import (
    AMOUNTS,
    DECLARED_COLUMNS,
    DROPOFF_TIME,
    FARE,
    FILE_MONTH,
    PICKUP_TIME,
    TOTAL,
)
from curbline.workspace import materialize


def curate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate usable trips and drop reversed charges.

    Each output row has its earliest file month and its number of occurrences in ``copies``.

    A reversal is a copy of a charge with all amounts negated, identified by a negative total (or
    fare, if the total is null). Flipping the signs back gives both the same grouping key, so one
    aggregation matches nearly all pairs. A reversal may remain unmatched because it or its charge
    is missing a value. It then cancels the charges that have the same pickup time (or dropoff
    time, if its pickup time is null) and match on every column where both are non-null.
    """
    is_reversal = F.coalesce(TOTAL, FARE, F.lit(0)) < 0
    sign = F.when(is_reversal, -1).otherwise(1)
    normalized_amounts = {name: sign * F.col(name) for name in AMOUNTS}
    deduplicated = materialize(
        trips.withColumns({"reversal": is_reversal, **normalized_amounts})
        .groupBy(*DECLARED_COLUMNS)
        .agg(
            F.min(FILE_MONTH).alias(FILE_MONTH),
            F.count_if(~F.col("reversal")).alias("copies"),
            F.count_if("reversal").alias("reversals"),
        ),
        "paired-records",
    )
    charges = filter_usable_trips(deduplicated.filter(F.col("reversals") == 0))
    unmatched_reversals = deduplicated.filter(F.col("copies") == 0).select(
        *DECLARED_COLUMNS
    )
    charges = _drop_reversed_charges(charges, unmatched_reversals, PICKUP_TIME)
    charges = _drop_reversed_charges(
        charges, unmatched_reversals.filter(F.isnull(PICKUP_TIME)), DROPOFF_TIME
    )
    return charges.select(FILE_MONTH, *DECLARED_COLUMNS, "copies")


def _drop_reversed_charges(
    charges: DataFrame, reversals: DataFrame, join_key: str
) -> DataFrame:
    """Anti-join charges to reversals on ``join_key``; other columns must match unless null."""
    aliases = {
        name: f"reversed_{name}" for name in DECLARED_COLUMNS if name != join_key
    }
    conditions = (
        ~(F.col(name) == F.col(alias)).eqNullSafe(False)
        for name, alias in aliases.items()
    )
    lookup = Lookup.of(reversals).renamed(aliases)
    return lookup.join_to(
        charges, [join_key], "left_anti", functools.reduce(operator.and_, conditions)
    )
