"""Verify an optimized run against a standard run, report by report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from curbline.concurrency import map_concurrently
from curbline.operators.comparison import Comparison
from curbline.operators.conform import union_all
from curbline.plans.suites import (
    HOURLY_DEMAND,
    HOURLY_FUSED,
    HOURLY_SPEED,
    OPTIMIZED_REPORTS,
    STANDARD_REPORTS,
    Report,
    Suite,
    stacked_columns,
)
from curbline.schema import build_schema
from curbline.sources.csv_files import MALFORMED_LINE, read_csv
from curbline.sources.filesystem import Storage, join_path
from curbline.sources.tables import empty_table

# Floating-point sums depend on summation order; this tolerance is well above that rounding error.
RELATIVE_TOLERANCE = 1e-9

_UNPARSED = "unparsed"


def verify_runs(
    spark: SparkSession, standard_dir: str, optimized_dir: str
) -> DataFrame:
    """Compare the output files of two runs, reporting differences without raising."""
    standard = _read_suite_lenient(spark, standard_dir, STANDARD_REPORTS)
    optimized = _read_suite_lenient(spark, optimized_dir, OPTIMIZED_REPORTS)
    return compare_suites(standard, split_fused_report(optimized))


def _read_suite_lenient(
    spark: SparkSession, folder: str, reports: list[Report]
) -> Suite:
    """Read each report using its schema, falling back to strings if the header does not match.

    A missing file yields an empty DataFrame with no columns.
    """

    def read_report(report: Report) -> DataFrame:
        path = join_path(folder, report.file_name)
        if not Storage(spark, path).exists(path):
            return empty_table(spark, StructType())
        raw_df = read_csv(spark, path, lenient=True)
        if raw_df.columns != report.schema.names:
            return raw_df
        string_schema = build_schema(
            dict.fromkeys([*raw_df.columns, MALFORMED_LINE], StringType())
        )
        return _parse_report_rows(
            read_csv(spark, path, string_schema, lenient=True), report.schema
        )

    return dict(zip(reports, map_concurrently(spark, read_report, reports)))


def _parse_report_rows(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast rows to ``schema``, listing the columns that failed to parse in ``unparsed``."""
    cast_exprs = {
        field.name: F.col(field.name).try_cast(field.dataType) for field in schema
    }
    failures = [
        F.when(F.isnotnull(MALFORMED_LINE) | (F.isnotnull(name) & expr.isNull()), name)
        for name, expr in cast_exprs.items()
    ]
    unparsed_cols = F.array_compact(F.array(*failures))
    return raw_df.withColumns({**cast_exprs, _UNPARSED: unparsed_cols}).drop(
        MALFORMED_LINE
    )


def split_fused_report(optimized: Suite) -> Suite:
    """Split an optimized suite's combined hourly report to match the standard suite."""
    suite = {report: df for report, df in optimized.items() if report != HOURLY_FUSED}
    suite[HOURLY_DEMAND] = optimized[HOURLY_FUSED].drop(HOURLY_SPEED.average)
    suite[HOURLY_SPEED] = optimized[HOURLY_FUSED].drop(HOURLY_DEMAND.rate)
    return suite


def compare_suites(baseline: Suite, other: Suite) -> DataFrame:
    """Compare two suites of standard reports and return one summary row per report.

    ``differing`` tolerates floating-point error, while ``exact_match`` does not. A report with
    unexpected column names or types on either side is a mismatch with no paired rows. A row whose
    key or value failed to parse never matches, even if the other side has identical text.
    """
    suites = baseline, other
    comparable_reports = [
        report
        for report in baseline
        if all(_matches_report_schema(suite[report], report) for suite in suites)
    ]
    summaries = [
        _summarize_unpaired_report(report, baseline[report], other[report])
        for report in baseline
        if report not in comparable_reports
    ]
    if comparable_reports:
        summaries.append(
            _compare(
                *(
                    {report: suite[report] for report in comparable_reports}
                    for suite in suites
                )
            )
        )
    return union_all(summaries)


def _matches_report_schema(df: DataFrame, report: Report) -> bool:
    return df.drop(_UNPARSED).schema.simpleString() == report.schema.simpleString()


def _stack_for_comparison(suite: Suite, side: str) -> DataFrame:
    """Union a suite into long format, tagging unparsed rows with ``side`` so they never match."""

    def to_long_format(report: Report, df: DataFrame) -> DataFrame:
        unparsed_cols = F.col(_UNPARSED) if _UNPARSED in df.columns else F.array()
        has_parse_error = F.arrays_overlap(unparsed_cols, F.lit(report.schema.names))
        return df.select(
            *stacked_columns(report), F.when(has_parse_error, side).alias("damaged_in")
        )

    return union_all(to_long_format(report, df) for report, df in suite.items())


def _compare(baseline: Suite, other: Suite) -> DataFrame:
    stacked_suites = _stack_for_comparison(baseline, "baseline"), _stack_for_comparison(
        other, "other"
    )
    comparison = Comparison(*stacked_suites, ["report", "group_key"])
    deviation = F.coalesce(*map(comparison.deviation, comparison.numeric_measures))
    summaries = comparison.pairs.groupBy("report").agg(
        *comparison.key_counts(RELATIVE_TOLERANCE),
        F.round(F.avg(deviation), 6).alias("mean_pct_deviation"),
        comparison.all_equal().alias("exact_match"),
    )
    # A report that is empty on both sides has no paired rows but still counts as a match.
    report_names = summaries.sparkSession.tvf.explode(
        F.lit([report.name for report in baseline])
    )
    return (
        report_names.toDF("report")
        .join(summaries, "report", "left")
        .fillna(0, ["paired", "only_baseline", "only_other", "differing"])
        .fillna(True, ["exact_match"])
    )


def _summarize_unpaired_report(
    report: Report, baseline: DataFrame, other: DataFrame
) -> DataFrame:
    return baseline.agg(
        F.lit(report.name).alias("report"),
        F.lit(0).cast("long").alias("paired"),
        F.count("*").alias("only_baseline"),
        other.agg(F.count("*")).scalar().alias("only_other"),
        F.lit(0).cast("long").alias("differing"),
        F.lit(None).cast("double").alias("mean_pct_deviation"),
        F.lit(False).alias("exact_match"),
    )
