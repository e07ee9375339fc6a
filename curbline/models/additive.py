"""Ridge regression on categorical features: an intercept plus one effect per feature value.

With only categorical features, the normal equations reduce to co-occurrence counts, which Spark
aggregates in one pass over the examples. They are then solved by backfitting: each feature in turn
is fitted to the residuals of the others. Counts and effects stay in DataFrames keyed by the raw
feature values, so features can have any cardinality.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.network.iteration import GraphLoop
from curbline.operators.lookup import Lookup
from curbline.workspace import materialize

# Null is its own category, encoded as 0 with ``is_null`` set because null join keys never match.
_KEY = ["feature", "is_null", "value"]

_SWEEPS_PER_CHECK = 2
_MAX_SWEEPS = 1000


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and an ``effect`` per value seen in training. Unseen values contribute zero."""

    intercept: float
    effects: Lookup

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[Column],
        target: Column,
        prior: float,
        tolerance: float = 1e-3,
    ) -> "AdditiveModel | None":
        """Fit integer-valued features by least squares. Return ``None`` if there are no examples.

        Each effect is shrunk toward zero by ``prior`` pseudo-observations with no effect. Iteration
        stops when the mean absolute change in effects over the last sweep, weighted by example
        count, is below ``tolerance``.
        """
        pairs = materialize(_pair_sums(examples, features, target), "feature-pairs")
        is_diagonal = F.col("node") == F.col("neighbour")
        n_pairs, intercept = pairs.agg(
            F.count("*"), F.sum("total") / F.sum("examples")
        ).first()
        if not n_pairs:
            return None
        loop = GraphLoop(
            n_pairs, _SWEEPS_PER_CHECK * len(features), _MAX_SWEEPS * len(features)
        )
        pairs_by_neighbour = loop.partition(pairs, "neighbour")
        diagonal_aggs = [
            F.max(F.when(is_diagonal, F.col(name))).alias(name)
            for name in ("examples", "total", "effect", "move")
        ]
        explained = F.sum(
            F.when(~is_diagonal, F.col("examples") * F.col("effect")).otherwise(0)
        )
        residual = F.col("total") - intercept * F.col("examples") - F.col("explained")

        def update_effects(effects: DataFrame, step: int) -> DataFrame:
            is_active = F.col("node.feature") == step % len(features)
            delta = F.when(
                is_active, residual / (F.col("examples") + prior) - F.col("effect")
            )
            effect = F.col("effect") + F.zeroifnull(delta)
            updates = {"effect": effect, "move": F.coalesce(delta, "move")}
            neighbour_effects = effects.select(
                F.col("node").alias("neighbour"), "effect", "move"
            )
            grouped = neighbour_effects.join(pairs_by_neighbour, "neighbour").groupBy(
                "node"
            )
            return grouped.agg(
                *diagonal_aggs, explained.alias("explained")
            ).withColumns(updates)

        def has_converged(effects: DataFrame) -> bool:
            mean_delta = F.sum(F.col("examples") * F.abs("move")) / F.sum("examples")
            return effects.agg(mean_delta).first()[0] < tolerance

        initial = pairs.filter(is_diagonal).withColumns(
            dict.fromkeys(["effect", "move"], F.lit(0.0))
        )
        effects = loop.run(initial, "node", update_effects, has_converged)
        return cls(intercept, Lookup.of(effects.select("node.*", "effect")))

    def predict(self, df: DataFrame, features: Sequence[Column]) -> DataFrame:
        """Add the prediction as ``estimate``. ``features`` must match those used in ``fit``."""
        predictions = df.withColumn("estimate", F.lit(self.intercept))
        for index, feature in enumerate(features):
            keyed = predictions.withColumns(dict(zip(_KEY, _key(index, feature))))
            estimate = (F.col("estimate") + F.zeroifnull("effect")).alias("estimate")
            predictions = self.effects.join_to(keyed, _KEY, "left").select(
                *df.columns, estimate
            )
        return predictions


def _key(feature_index: int, value: Column) -> list[Column]:
    return [F.lit(feature_index), value.isNull(), F.zeroifnull(value.cast("long"))]


def _pair_sums(
    examples: DataFrame, features: Sequence[Column], target: Column
) -> DataFrame:
    """Count examples and sum the target for each pair of feature values, including self-pairs."""
    feature_cols = {f"value_{index}": feature for index, feature in enumerate(features)}
    nodes = [
        F.struct(
            *(part.alias(field) for field, part in zip(_KEY, _key(index, F.col(name))))
        )
        for index, name in enumerate(feature_cols)
    ]
    pairs = list(itertools.product(nodes, repeat=2))
    stacked_pairs = F.stack(F.lit(len(pairs)), *itertools.chain(*pairs)).alias(
        "node", "neighbour"
    )
    return (
        examples.withColumns(feature_cols)
        .groupBy(*feature_cols)
        .agg(F.count("*").alias("examples"), F.sum(target).alias("total"))
        .select(stacked_pairs, "examples", "total")
        .groupBy("node", "neighbour")
        .agg(F.sum("examples").alias("examples"), F.sum("total").alias("total"))
    )
