"""Compare two keyed tables of any size: equality, differing rows and mean deviation."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from curbline.functions.numeric import is_finite, percent_difference

SIDES = ("baseline", "other")


class SchemaMismatchError(ValueError):
    """Raised when the compared tables have different column names or types."""


class Comparison:
    """A comparison of two tables matched by key. Every non-key column is a measure.

    Rows are matched by key, not position, so a missing row does not affect the others. Keys and
    measures use null-safe equality, and NaN equals NaN. A key duplicated on either side has an
    ambiguous value, so it counts as changed and has no deviation.

    ``pairs`` has one row per key, with ``baseline_<measure>`` and ``other_<measure>`` columns.
    """

    def __init__(self, baseline: DataFrame, other: DataFrame, keys: Sequence[str]):
        if sorted(baseline.dtypes) != sorted(other.dtypes):
            raise SchemaMismatchError(
                f"Cannot compare {baseline.dtypes} with {other.dtypes}"
            )
        fields = [field for field in baseline.schema if field.name not in keys]
        self.keys = list(keys)
        self.measures = [field.name for field in fields]
        self.numeric_measures = [
            f.name for f in fields if isinstance(f.dataType, NumericType)
        ]
        self.pairs = self._pair(baseline, other)

    def _pair(self, baseline: DataFrame, other: DataFrame) -> DataFrame:
        # Grouping the union acts as a full outer join without fan-out on duplicate keys.
        combined_df = baseline.withColumn("_side", F.lit(0)).unionByName(
            other.withColumn("_side", F.lit(1))
        )
        agg_exprs = []
        for side_index, side in enumerate(SIDES):
            is_from_side = F.col("_side") == side_index
            agg_exprs.append(F.count_if(is_from_side).alias(f"_{side}_rows"))
            agg_exprs += [
                F.max(F.when(is_from_side, F.col(name))).alias(f"{side}_{name}")
                for name in self.measures
            ]
        return combined_df.groupBy(*self.keys).agg(*agg_exprs)

    def status(self, tolerance: float = 0.0) -> Column:
        """Classify each pair as ``only_baseline``, ``only_other``, ``changed`` or ``equal``.

        Finite numbers are equal if they differ by at most ``tolerance * abs(baseline)``.
        """
        match_conditions = [self._agrees(name, tolerance) for name in self.measures]
        return (
            F.when(F.col("_other_rows") == 0, "only_baseline")
            .when(F.col("_baseline_rows") == 0, "only_other")
            .when(
                functools.reduce(operator.and_, match_conditions, _is_one_to_one()),
                "equal",
            )
            .otherwise("changed")
        )

    def _agrees(self, measure: str, tolerance: float) -> Column:
        baseline, other = _measure_column_pair(measure)
        is_equal = baseline.eqNullSafe(other)
        if not tolerance or measure not in self.numeric_measures:
            return is_equal
        baseline = baseline.cast("double")
        other = other.cast("double")
        is_close = F.abs(baseline - other) <= tolerance * F.abs(baseline)
        return is_equal | (is_finite(baseline) & is_close)

    def deviation(self, measure: str) -> Column:
        """Return a measure's absolute percent deviation for each pair, or null if undefined."""
        return F.when(
            _is_one_to_one(), percent_difference(*_measure_column_pair(measure))
        )

    def key_counts(self, tolerance: float = 0.0) -> list[Column]:
        """Return aggregates over ``pairs`` that count matched, unmatched and differing keys."""
        status = self.status(tolerance)
        return [
            F.count_if(status.isin("equal", "changed")).alias("paired"),
            F.count_if(status == "only_baseline").alias("only_baseline"),
            F.count_if(status == "only_other").alias("only_other"),
            F.count_if(status == "changed").alias("differing"),
        ]

    def all_equal(self) -> Column:
        """Return an aggregate over ``pairs`` that is true if both tables are exactly equal."""
        return F.count_if(self.status() != "equal") == 0

    def verdict(self, *group_by: Column | str) -> DataFrame:
        """Return the key counts and ``is_equal``, optionally grouped by key expressions."""
        return self.pairs.groupBy(*group_by).agg(
            *self.key_counts(), self.all_equal().alias("is_equal")
        )

    def differences(self) -> DataFrame:
        """Return changed and unmatched keys with their ``status`` and both sides' measures."""
        measure_cols = [f"{side}_{name}" for name in self.measures for side in SIDES]
        status_df = self.pairs.select(
            *self.keys, self.status().alias("status"), *measure_cols
        )
        return status_df.filter(F.col("status") != "equal")

    def mean_deviations(self) -> DataFrame:
        """Return the mean absolute percent deviation of each numeric measure, where defined.

        Pairs with a zero baseline or a non-finite value are skipped and not counted in ``compared``.
        """
        deviations = F.array(
            *(
                F.struct(
                    F.lit(name).alias("measure"), self.deviation(name).alias("percent")
                )
                for name in self.numeric_measures
            )
        ).cast("array<struct<measure: string, percent: double>>")
        return (
            self.pairs.select(F.inline(deviations))
            .filter(F.isnotnull("percent"))
            .groupBy("measure")
            .agg(
                F.count("*").alias("compared"),
                F.avg("percent").alias("mean_pct_deviation"),
            )
        )


def _measure_column_pair(measure: str) -> tuple[Column, Column]:
    return F.col(f"baseline_{measure}"), F.col(f"other_{measure}")


def _is_one_to_one() -> Column:
    return (F.col("_baseline_rows") == 1) & (F.col("_other_rows") == 1)
