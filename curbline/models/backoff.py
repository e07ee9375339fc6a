"""A backoff model that predicts from the most specific context with enough training examples.

Fitting counts each target's values per context in a single scan, so it scales to any number of
trips. Prediction is one lookup per context. Nulls and unseen values need no special handling: null
is its own category, and unseen values fall back to a broader context, then to the global estimate.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.operators.lookup import Lookup

Contexts = Mapping[str, Sequence[Sequence[str]]]

# Key of the global context, which covers all examples.
_OVERALL = 0


def most_frequent() -> Column:
    """Return an aggregate for a context's most frequent value, breaking ties by greatest value."""
    return F.max_by("value", F.struct("examples", "value"))


def quantile(probability: float | list[float]) -> Column:
    """Return an aggregate for a quantile of a context's values, or an array of quantiles."""
    return F.percentile("value", probability, F.col("examples"))


@dataclass(frozen=True)
class BackoffModel:
    """Per-context estimates (``table``) and global fallbacks (``overall``) for each target."""

    contexts: Contexts
    estimates: Sequence[str]
    table: Lookup
    overall: Mapping[str, Mapping[str, object]]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        contexts: Contexts,
        estimates: Mapping[str, Column],
        min_examples: int,
    ) -> "BackoffModel":
        """Compute the named ``estimates`` for each target column.

        ``contexts`` lists each target's sets of feature columns, most specific first. Targets must
        share a data type and have low cardinality, such as labels or quantized numbers.
        """
        is_overall = F.col("_context") == _OVERALL
        table = Lookup.of(
            _count_values(examples, contexts)
            .groupBy("_target", "_context")
            .agg(
                F.sum("examples").alias("support"),
                *(estimate.alias(name) for name, estimate in estimates.items()),
            )
            .filter((F.col("support") >= min_examples) | is_overall)
            .drop("support")
        )
        targets = list(contexts)
        overall = {
            targets[row["_target"]]: row.asDict()
            for row in table.rows.filter(is_overall).collect()
        }
        return cls(contexts, list(estimates), table, overall)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``<target>_<estimate>`` columns, which are null for targets with no training data."""
        joined, predictions = _break_codegen_stage(df), []
        for target, levels in self.contexts.items():
            for level, key in enumerate(_context_keys(target, levels)):
                aliases = {name: f"_{target}_{name}_{level}" for name in self.estimates}
                keyed = joined.withColumn("_context", key)
                joined = self.table.renamed(aliases).join_to(
                    keyed, ["_context"], "left"
                )
            for name in self.estimates:
                level_cols = [
                    f"_{target}_{name}_{level}" for level in range(len(levels))
                ]
                fallback = F.lit(self.overall.get(target, {}).get(name))
                fallback = fallback.cast(self.table.rows.schema[name].dataType)
                predictions.append(
                    F.coalesce(*level_cols, fallback).alias(f"{target}_{name}")
                )
        return _break_codegen_stage(joined).select(*df.columns, *predictions)


def _break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary using a no-op coalesce.

    Fusing features, lookups and scoring generates a method so large that the JVM JIT-compiles it
    late or not at all.
    """
    return df.coalesce(2**31 - 1)


def _count_values(examples: DataFrame, contexts: Contexts) -> DataFrame:
    """Count examples by target, context and non-null ``value``."""
    key_names = [f"key_{level}" for level in range(max(map(len, contexts.values())))]
    overall_key = F.lit(_OVERALL).cast("long")
    stack_args = []
    for index, (target, levels) in enumerate(contexts.items()):
        padding = [overall_key] * (len(key_names) - len(levels))
        stack_args += [
            F.lit(index),
            F.col(target),
            *_context_keys(target, levels),
            *padding,
        ]

    # Pre-aggregate on all context keys, so that only the counts are exploded per context.
    all_contexts = F.array_distinct(F.array(overall_key, *key_names))
    return (
        examples.select(
            F.stack(F.lit(len(contexts)), *stack_args).alias(
                "_target", "value", *key_names
            )
        )
        .filter(F.isnotnull("value"))
        .groupBy("_target", "value", *key_names)
        .count()
        .withColumn("_context", F.explode(all_contexts))
        .groupBy("_target", "_context", "value")
        .agg(F.sum("count").alias("examples"))
    )


def _context_keys(target: str, levels: Sequence[Sequence[str]]) -> list[Column]:
    """Return a 64-bit hash key for each context level of a target."""
    # xxhash64 skips nulls, so include a null indicator for each feature.
    return [
        F.xxhash64(
            F.xxhash64(F.lit(f"{target} {level}")), *features, *map(F.isnull, features)
        )
        for level, features in enumerate(levels)
    ]
