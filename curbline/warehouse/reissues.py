"""Apply republished monthly files. The latest issue (version) replaces the entire month."""

import functools
import operator
from collections import defaultdict
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.schema import FILE_MONTH, ISSUE
from curbline.sources.tables import read_table_or_empty, replace_partitions

FIRST_ISSUE = 1


def get_latest_issues(issues: DataFrame) -> dict[date, int]:
    """Return the highest issue number for each month.

    One value per calendar month is collected to the driver, so the months can be pushed down as
    literal filters that skip the files of all other months.
    """
    return dict(issues.groupBy(FILE_MONTH).agg(F.max(ISSUE)).collect())


def filter_by_issue(issues: DataFrame, issue_by_month: dict[date, int]) -> DataFrame:
    """Return the rows whose month and issue number match an entry in ``issue_by_month``."""
    months_by_issue = defaultdict(list)
    for month, issue in issue_by_month.items():
        months_by_issue[issue].append(month)
    conditions = [
        (F.col(ISSUE) == issue) & F.col(FILE_MONTH).isin(months)
        for issue, months in months_by_issue.items()
    ]
    return issues.filter(functools.reduce(operator.or_, conditions, F.lit(False)))


class ReplacementPlan(NamedTuple):
    """The trips to keep, delete and insert when applying reissues."""

    untouched: DataFrame
    withdrawn: DataFrame
    reissued: DataFrame


def plan_replacement(trips: DataFrame, reissues: DataFrame) -> ReplacementPlan:
    """Split the trips by whether their month was reissued, and select each month's latest issue."""
    latest_issues = get_latest_issues(reissues)
    is_replaced = F.col(FILE_MONTH).isin(list(latest_issues))
    new_rows = filter_by_issue(reissues, latest_issues).select(*trips.columns)
    return ReplacementPlan(
        trips.filter(~is_replaced), trips.filter(is_replaced), new_rows
    )


def backfill_original_issues(trips: DataFrame, table_path: str) -> None:
    """Backfill the original issue of each month that is missing or only partially loaded.

    Reissued and fully loaded months are skipped, so a rerun rewrites nothing.
    """
    originals = trips.withColumn(ISSUE, F.lit(FIRST_ISSUE))
    target = read_table_or_empty(trips.sparkSession, table_path, originals.schema)
    stored_counts = (
        target.groupBy(FILE_MONTH, ISSUE).count().toDF("month", ISSUE, "stored_rows")
    )
    is_loaded = (F.col(ISSUE) != FIRST_ISSUE) | (F.col("stored_rows") == F.col("count"))
    incoming_counts = trips.groupBy(FILE_MONTH).count()
    pending = incoming_counts.join(
        stored_counts, (F.col(FILE_MONTH) == F.col("month")) & is_loaded, "left_anti"
    )
    needs_backfill = F.col(FILE_MONTH).isin([month for month, _ in pending.collect()])
    replace_partitions(originals.filter(needs_backfill), table_path, [FILE_MONTH])


def upsert_issues(issues: DataFrame, table_path: str) -> DataFrame:
    """Upsert whole months into a table partitioned by month, and return the table.

    An issue older than the stored reissue is ignored, so arrival order does not matter. An issue
    with the same number is rewritten, which completes an interrupted overwrite.
    """
    spark = issues.sparkSession
    incoming = get_latest_issues(issues)
    target = read_table_or_empty(spark, table_path, issues.schema)
    is_reissued = F.col(FILE_MONTH).isin(list(incoming)) & (F.col(ISSUE) != FIRST_ISSUE)
    stored = get_latest_issues(target.filter(is_reissued))
    pending = {
        month: issue
        for month, issue in incoming.items()
        if issue >= stored.get(month, issue)
    }
    replace_partitions(filter_by_issue(issues, pending), table_path, [FILE_MONTH])
    return read_table_or_empty(spark, table_path, issues.schema)
