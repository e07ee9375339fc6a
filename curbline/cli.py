"""CLI to validate and conform trip files, publish and verify reports, and run individual jobs."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from curbline.catalog import JOBS, writes_output
from curbline.plans import runs
from curbline.plans.verification import verify_runs
from curbline.quality.deliveries import check_delivery
from curbline.session import build_session
from curbline.sources.tables import replace_table, table_path
from curbline.warehouse.loading import conform_trip_files


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to ``sys.argv[1:]``."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
    else:
        arguments.action(build_session(), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbline", description="Taxi-trip analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    plan = argparse.ArgumentParser(add_help=False)
    plan.add_argument(
        "--optimized", action="store_true", help="publish the four-report plan"
    )
    plan.add_argument(
        "--nulls",
        choices=["strict", "drop"],
        default="strict",
        help="fail on a trip that lacks a required value (the default), or skip it",
    )

    local = commands.add_parser(
        "local", parents=[plan], help="report on trips of one layout"
    )
    local.add_argument("-t", "--trips", required=True, help="a Parquet file or folder")
    local.add_argument("-z", "--zones", required=True, help="the zone lookup as CSV")
    local.add_argument("-o", "--output-dir", required=True, help="where the reports go")
    local.set_defaults(action=_run_local)

    bucket = commands.add_parser(
        "bucket", parents=[plan], help="report on the full history"
    )
    bucket.add_argument("root", help="the URI that holds data/*.parquet and zones.csv")
    bucket.add_argument(
        "-o",
        "--output-dir",
        default=runs.DEFAULT_OUTPUT_FOLDER,
        help="a folder under the root",
    )
    bucket.add_argument(
        "--incremental",
        action="store_true",
        help="keep totals per file and read only new files",
    )
    bucket.set_defaults(action=_run_bucket)

    verify = commands.add_parser("verify", help="compare the reports of both plans")
    verify.add_argument("standard_dir")
    verify.add_argument("optimized_dir")
    verify.set_defaults(action=_verify)

    check = commands.add_parser(
        "check", help="list the faults of a folder of trip files"
    )
    check.add_argument("folder")
    check.set_defaults(action=_check)

    conform = commands.add_parser(
        "conform", help="unite a folder of trip files in one table"
    )
    conform.add_argument("folder")
    conform.add_argument("table")
    conform.set_defaults(action=_conform)

    job = commands.add_parser("job", help="run one job on a data folder")
    job.add_argument("name", choices=JOBS, metavar="name", help="see the list command")
    job.add_argument("data_dir")
    job.add_argument(
        "-o", "--output-dir", help="where the result goes; without it, a preview"
    )
    job.set_defaults(action=_run_job)

    commands.add_parser("list", help="list the jobs")
    return parser


def _run_local(spark: SparkSession, arguments: argparse.Namespace) -> None:
    paths = arguments.trips, arguments.zones, arguments.output_dir
    runs.run_local(spark, *paths, optimized=arguments.optimized, nulls=arguments.nulls)


def _run_bucket(spark: SparkSession, arguments: argparse.Namespace) -> None:
    runs.run_bucket(
        spark,
        arguments.root,
        arguments.output_dir,
        optimized=arguments.optimized,
        nulls=arguments.nulls,
        incremental=arguments.incremental,
    )


def _verify(spark: SparkSession, arguments: argparse.Namespace) -> None:
    verify_runs(spark, arguments.standard_dir, arguments.optimized_dir).show(
        truncate=False
    )


def _check(spark: SparkSession, arguments: argparse.Namespace) -> None:
    report = check_delivery(spark, arguments.folder)
    report.show(report.count(), truncate=False)


def _conform(spark: SparkSession, arguments: argparse.Namespace) -> None:
    conform_trip_files(spark, arguments.folder, arguments.table)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.name]
    data_dir = arguments.data_dir
    output_dir = arguments.output_dir
    if not output_dir:
        job(spark, data_dir).show()
    elif writes_output(job):
        job(spark, data_dir, output_dir)
    else:
        replace_table(job(spark, data_dir), table_path(output_dir, arguments.name))
