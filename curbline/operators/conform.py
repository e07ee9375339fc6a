"""Conform tables with different schemas to a target schema and union them."""

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from curbline.functions.convert import convert


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by the target schema."""


def build_cast_expressions(
    source_schema: StructType, target_schema: StructType, origin: str
) -> dict[str, Column]:
    """Build a cast expression for each target column, matching by case-insensitive name.

    ``origin`` identifies the source table or file in the error raised for missing columns.
    """
    source_fields = {field.name.lower(): field for field in source_schema}
    missing = [
        name for name in target_schema.names if name.lower() not in source_fields
    ]
    if missing:
        raise MissingColumnsError(f"{origin} lacks the columns {', '.join(missing)}")
    cast_exprs = {}
    for target_field in target_schema:
        field = source_fields[target_field.name.lower()]
        cast_exprs[target_field.name] = convert(
            F.col(field.name), field.dataType, target_field.dataType
        )
    return cast_exprs


def conform(
    df: DataFrame, target_schema: StructType, origin: str = "The table"
) -> DataFrame:
    """Select and cast columns to match ``target_schema``. Values that fail to cast become null."""
    cast_exprs = build_cast_expressions(df.schema, target_schema, origin)
    string_cols = {name.lower() for name, dtype in df.dtypes if dtype == "string"}
    for field in target_schema:
        if field.name.lower() in string_cols and not isinstance(
            field.dataType, StringType
        ):
            # Wrap in a generator so Spark parses the string once, not again in every filter on it.
            cast_exprs[field.name] = F.explode(F.array(cast_exprs[field.name]))
    return df.select(*(expr.alias(name) for name, expr in cast_exprs.items()))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return functools.reduce(lambda left, right: left.unionByName(right), dfs)
