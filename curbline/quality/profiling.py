"""Profile the declared columns in each source schema, including cast failures."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from curbline.operators.conform import build_cast_expressions, union_all
from curbline.schema import DECLARED_SCHEMA
from curbline.sources.trip_files import SOURCE_TABLE


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, failed-cast and exact distinct counts, plus min and max, by table and column.

    Grouping by value first distributes the exact distinct count across all tasks, even for
    high-cardinality columns. Columns of the same type share one aggregation, and each is read once.
    """
    converted = union_all(
        _cast_with_null_flags(df, name).withColumn("table", F.lit(index))
        for index, (name, df) in enumerate(tables.items())
    )
    columns_by_type = defaultdict(list)
    for field in DECLARED_SCHEMA:
        columns_by_type[field.dataType].append(field.name)
    profiles = union_all(
        _compute_column_stats(converted, len(tables), data_type, names)
        for data_type, names in columns_by_type.items()
    )
    source_table = F.get(F.lit(list(tables)), F.col("table")).alias(SOURCE_TABLE)
    return profiles.select(source_table, "*").drop("table")


def _cast_with_null_flags(df: DataFrame, table_name: str) -> DataFrame:
    """Cast each declared column and flag whether it was null before the cast."""
    cast_exprs = build_cast_expressions(df.schema, DECLARED_SCHEMA, table_name)
    return df.select(
        *(expr.alias(column) for column, expr in cast_exprs.items()),
        *(F.isnull(column).alias(f"{column}_was_null") for column in cast_exprs),
    )


def _compute_column_stats(
    converted: DataFrame, num_tables: int, data_type: DataType, columns: list[str]
) -> DataFrame:
    null_flags = F.array(*(f"{column}_was_null" for column in columns))
    # Add zero-count rows so that the columns of empty tables still appear in the output.
    zero_counts = converted.sparkSession.range(0, num_tables, numPartitions=1).select(
        F.col("id").cast("int").alias("table"),
        F.explode(F.sequence(F.lit(0), F.lit(len(columns) - 1))).alias("column"),
        F.lit(0).alias("count"),
    )
    value_counts = (
        converted.select("*", F.posexplode(F.array(*columns)).alias("column", "value"))
        .groupBy(
            "table",
            "column",
            F.get(null_flags, F.col("column")).alias("was_null"),
            "value",
        )
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
    )
    row_count = F.col("count")
    value = F.col("value")
    was_null = F.col("was_null")
    if isinstance(data_type, TimestampNTZType):
        time_value = value
        numeric_value = F.lit(None).cast("double")
    else:
        time_value = F.lit(None).cast("timestamp_ntz")
        numeric_value = F.nanvl(value.cast("double"), F.lit(None))
    column_name = F.get(F.lit(columns), F.col("column")).alias("column_name")
    return value_counts.groupBy("table", column_name).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(was_null, row_count).otherwise(0)).alias("null_count"),
        F.sum(F.when(~was_null & value.isNull(), row_count).otherwise(0)).alias(
            "failed_count"
        ),
        F.count(value).alias("distinct_count"),
        F.min(time_value).alias("min_time"),
        F.max(time_value).alias("max_time"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
    )
