"""Array expressions that scale linearly with document length.

Positions are zero-based. A *span* is a struct of inclusive ``first`` and ``last`` positions.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<first:int,last:int>>"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def slice_array(items: Column, start: Column, length: Column | int) -> Column:
    """Return up to ``length`` items from position ``start``, dropping nulls.

    Inside a lambda, Spark's built-in ``slice`` copies the entire array on every call.
    """
    positions = F.sequence(start, start + length - 1)
    return F.array_compact(F.transform(positions, lambda pos: F.get(items, pos)))


def span(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into disjoint spans in ascending order."""

    def to_spans(positions: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                positions,
                lambda pos, i: ~F.get(positions, i + step).eqNullSafe(pos + step),
            )

        return F.zip_with(find_boundaries(-1), find_boundaries(1), span)

    return bind(F.sort_array(F.array_distinct(_positions(spans))), to_spans)


def count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by ``spans``, which must be disjoint."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, s: acc + s["last"] - s["first"] + 1)


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the items covered by any span from a non-empty array, preserving order."""

    def select_uncovered(array: Column) -> Column:
        uncovered = F.array_except(
            F.sequence(F.lit(0), F.size(array) - 1), _positions(spans)
        )
        return F.transform(uncovered, lambda pos: array[pos])

    return bind(items, select_uncovered)


def _positions(spans: Column) -> Column:
    return F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"])))
