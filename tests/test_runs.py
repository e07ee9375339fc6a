"""Test end-to-end runs from trip files to CSV reports against hand-computed expected values."""

import math
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from curbline.cli import main
from curbline.operators.conform import MissingColumnsError
from curbline.plans.runs import read_suite, run_bucket, run_local
from curbline.plans.suites import BOROUGH_TIPS, HOURLY_SPEED, STANDARD_REPORTS
from curbline.plans.verification import compare_suites, verify_runs
from curbline.schema import DECLARED_COLUMNS, FARE, PICKUP_TIME, TIP
from curbline.sources.trip_files import UnreadableFileError
from tests.assertions import collect_sorted_rows
from tests.datasets import (
    make_arrow_table,
    to_recent_schema,
    in_text_layout,
    trip,
    write_data_dir,
    write_file,
)

# The data spans 731 full days (2 full years) and ends with a trip from an unknown zone.
TRIPS = [
    *[trip("2019-01-01 23:00", 1800, 5.0, (4, 2), tip=2.0)] * 1462,
    *[trip("2020-02-29 08:00", 600, 1.0, (2, 4), tip=0.0)] * 730,
    trip("2020-02-29 08:30", 7200, 100.0, (999, 265), tip=-1.0),
    trip("2020-07-04 12:00", 0, 3.0, (264, 999), tip=9.0),
    trip("2020-07-04 13:00", 0, 0.0, (265, 4), tip=731.0),
    trip("2021-01-02 01:00", -1800, 2.0, (999, 1), tip=10.0, **{FARE: None}),
]
LOOKUP = (
    '"LocationID","Borough","Zone","service_zone"\r\n'
    '1,"Airport","Terminal","Air"\r\n'
    '2,"East","Bay","Outer"\r\n'
    '4,"Centre","Market, Old","Core"\r\n'
    '5,"Island","Heights","Outer"\r\n'
    '264,"Unknown","N/A","N/A"\r\n'
    '265,"N/A","Outside","N/A"\r\n'
)
SHARED_FILES = {
    "1_trips_per_borough.csv": "borough,trips\nCentre,2\nEast,0\nN/A,0\nUnknown,0\n",
    "3_trips_per_month.csv": "month,trips\nJANUARY,731\nFEBRUARY,365\nJULY,1\n",
    "5_average_tips_by_borough.csv": (
        "destination_borough,avg_tips\nAirport,10.0\nCentre,1.0\nEast,2.0\nN/A,-1.0\n"
    ),
}
SPEED_AT_8 = 830 / (445_200 / 3600)
STANDARD_FILES = SHARED_FILES | {
    "2_trips_per_hour.csv": "hour,trips\n1,0\n8,1\n12,0\n13,0\n23,2\n",
    "4_average_speed.csv": (
        f"hour,avg_speed\n1,-4.0\n8,{SPEED_AT_8}\n12,Infinity\n13,NaN\n23,10.0\n"
    ),
}
OPTIMIZED_FILES = SHARED_FILES | {
    "2-4_trips_and_speed_per_hour.csv": (
        f"hour,trips,avg_speed\n1,0,-4.0\n8,1,{SPEED_AT_8}\n12,0,Infinity\n13,0,NaN\n23,2,10.0\n"
    )
}


def read_folder_contents(folder: Path) -> dict[str, str]:
    return {path.name: path.read_text() for path in folder.iterdir()}


@pytest.fixture
def root(tmp_path) -> Path:
    """Return a storage root that contains the zone lookup but no trip files."""
    (tmp_path / "zones.csv").write_bytes(LOOKUP.encode())
    return tmp_path


def run(spark, root: Path, trips: list[dict], output_dir: str = "out", **options):
    trip_path = write_file(root / "trips.parquet", trips)
    return run_local(
        spark, trip_path, str(root / "zones.csv"), str(root / output_dir), **options
    )


def test_run_defaults_to_standard_plan(spark, root):
    suite = run(spark, root, TRIPS)
    assert read_folder_contents(root / "out") == STANDARD_FILES
    speeds = [speed for _, speed in collect_sorted_rows(suite[HOURLY_SPEED])]
    assert speeds == pytest.approx(
        [-4.0, SPEED_AT_8, math.inf, math.nan, 10.0], nan_ok=True
    )


def test_rerun_after_interruption_overwrites_output_and_cleans_up_staging(spark, root):
    run(spark, root, TRIPS[:5], optimized=True)
    stale_staging_dir = root / "out" / "_3_trips_per_month.csv.staging"
    stale_staging_dir.mkdir()
    (stale_staging_dir / "part-00000-stale.csv").write_text("month,trips\nMAY,")
    run(spark, root, TRIPS, optimized=True)
    assert read_folder_contents(root / "out") == OPTIMIZED_FILES


def test_span_under_one_day_produces_null_rates(spark, root):
    run(spark, root, [trip("2024-01-10 08:00", route=(4, 2)), trip("2024-01-11 07:59")])
    assert (
        read_folder_contents(root / "out")["2_trips_per_hour.csv"]
        == "hour,trips\n7,\n8,\n"
    )


def test_empty_input_writes_headers_only(spark, root):
    run(spark, root, [])
    headers = {
        name: text.splitlines(keepends=True)[0] for name, text in STANDARD_FILES.items()
    }
    assert read_folder_contents(root / "out") == headers


def test_null_value_fails_in_strict_mode_and_is_skipped_in_drop_mode(spark, root):
    trips = [*TRIPS, trip("1999-01-01 00:00", tip=None)]
    with pytest.raises(SparkRuntimeException, match=TIP):
        run(spark, root, trips)
    assert not (root / "out").exists()
    run(spark, root, trips, nulls="drop")
    assert read_folder_contents(root / "out") == STANDARD_FILES


def test_bucket_run_unions_mixed_schemas_and_ignores_other_files(spark, root):
    data_dir = root / "data"
    write_file(
        data_dir / "a.parquet",
        [in_text_layout(row) for row in TRIPS[0::4]],
        "trips_early",
    )
    write_file(data_dir / "b c.parquet", TRIPS[1::4])
    write_file(data_dir / "d.parquet", TRIPS[2::4])
    write_file(
        data_dir / "e.parquet",
        [to_recent_schema(row) for row in TRIPS[3::4]],
        "trips_recent",
    )
    write_file(data_dir / "nested" / "f.parquet", TRIPS)
    (data_dir / "notes.txt").write_text("not a trip file")
    run_bucket(spark, root.as_uri())
    assert read_folder_contents(root / "out") == STANDARD_FILES


def test_incremental_run_reads_only_new_and_changed_files(spark, root):
    data_dir = root / "data"
    unchanged_file = Path(write_file(data_dir / "007.parquet", TRIPS[0::3]))
    write_file(data_dir / "b 100%.parquet", [trip("1999-01-01 00:00")])
    deleted_file = Path(write_file(data_dir / "c.parquet", [trip("2030-01-01 05:00")]))
    run_bucket(spark, str(root), incremental=True)

    # Zero out the file but keep its size and mtime, so the run fails if it rereads the file.
    original_stat = unchanged_file.stat()
    unchanged_file.write_bytes(bytes(original_stat.st_size))
    os.utime(unchanged_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    deleted_file.unlink()
    write_file(data_dir / "b 100%.parquet", TRIPS[1::3])
    write_file(
        data_dir / "d.parquet",
        [in_text_layout(row) for row in TRIPS[2::3]],
        "trips_early",
    )
    run_bucket(spark, str(root), incremental=True)
    assert read_folder_contents(root / "out") == STANDARD_FILES
    run_bucket(spark, str(root), "again", optimized=True, incremental=True)
    assert read_folder_contents(root / "again") == OPTIMIZED_FILES


def test_strict_incremental_run_validates_files_processed_in_drop_mode(spark, root):
    write_file(root / "data" / "a.parquet", [trip(), trip(tip=None)])
    run_bucket(spark, str(root), nulls="drop", incremental=True)
    with pytest.raises(SparkRuntimeException, match=TIP):
        run_bucket(spark, str(root), incremental=True)


def test_bucket_run_errors_identify_missing_files_and_columns(spark, root):
    with pytest.raises(FileNotFoundError, match="No trip file"):
        run_bucket(spark, str(root))
    write_file(root / "data" / "whole.parquet", TRIPS)
    pq.write_table(
        make_arrow_table(TRIPS).drop_columns(PICKUP_TIME),
        root / "data" / "short.parquet",
    )
    with pytest.raises(
        MissingColumnsError, match=f"short.parquet lacks the columns {PICKUP_TIME}"
    ):
        run_bucket(spark, str(root))
    write_file(root / "data" / "month.parquet" / "part_without_extension", TRIPS)
    with pytest.raises(FileNotFoundError, match="No trip file .* in .*month.parquet"):
        run_bucket(spark, str(root))


def test_each_part_file_is_conformed_and_validated(spark, root):
    month_dir = root / "data" / "m.parquet"
    write_file(month_dir / "part-0.parquet", TRIPS[0::2])
    write_file(
        month_dir / "part-1.parquet",
        list(map(in_text_layout, TRIPS[1::2])),
        "trips_early",
    )
    run_bucket(spark, str(root))
    assert read_folder_contents(root / "out") == STANDARD_FILES

    pq.write_table(
        make_arrow_table(TRIPS).drop_columns(TIP), month_dir / "part-1.parquet"
    )
    with pytest.raises(
        MissingColumnsError, match=f"part-1.parquet lacks the columns {TIP}"
    ):
        run_bucket(spark, str(root), nulls="drop")
    with pytest.raises(MissingColumnsError, match="part-1.parquet"):
        run_local(
            spark,
            str(month_dir),
            str(root / "zones.csv"),
            str(root / "out"),
            nulls="drop",
        )
    (month_dir / "part-1.parquet").write_bytes(b"")
    with pytest.raises(UnreadableFileError, match="part-1.parquet"):
        run_bucket(spark, str(root), nulls="drop")
    assert read_folder_contents(root / "out") == STANDARD_FILES


def test_incremental_run_detects_part_file_rewritten_with_same_size(spark, root):
    part_file = root / "data" / "m.parquet" / "part-0.parquet"
    sizes = set()
    for day, tip in enumerate([1.0, 9.0]):
        os.utime(write_file(part_file, [trip(tip=tip)]), (0, 86_400 * day))
        sizes.add(part_file.stat().st_size)
        suite = run_bucket(spark, str(root), incremental=True)
    assert len(sizes) == 1 and collect_sorted_rows(suite[BOROUGH_TIPS]) == [
        ("East", 9.0)
    ]


def test_plans_differ_only_on_duplicate_lookup_ids(spark, root):
    (root / "zones.csv").write_bytes(f"{LOOKUP}4,East,Market,Core\r\n".encode())
    run(spark, root, TRIPS, "standard")
    run(spark, root, TRIPS, "optimized", optimized=True)
    assert collect_sorted_rows(
        verify_runs(spark, str(root / "standard"), str(root / "optimized"))
    ) == [
        ("1_trips_per_borough", 3, 1, 0, 0, 0.0, False),
        ("2_trips_per_hour", 5, 0, 0, 0, 0.0, True),
        ("3_trips_per_month", 3, 0, 0, 0, 0.0, True),
        ("4_average_speed", 5, 0, 0, 0, 0.0, True),
        ("5_average_tips_by_borough", 3, 1, 0, 0, 0.0, False),
    ]


def test_verification_distinguishes_floating_point_noise_from_real_differences(
    spark, tmp_path
):
    for name, text in STANDARD_FILES.items():
        (tmp_path / name).write_text(text)
    baseline = read_suite(spark, str(tmp_path))
    borough_report, hourly_report, *_ = STANDARD_REPORTS
    speeds_df = baseline[HOURLY_SPEED]
    tips_df = baseline[BOROUGH_TIPS]
    modified = baseline | {
        borough_report: baseline[borough_report].withColumnRenamed("trips", "rides"),
        HOURLY_SPEED: speeds_df.withColumn(
            "avg_speed", speeds_df["avg_speed"] * (1 + 1e-12)
        ),
        BOROUGH_TIPS: tips_df.withColumn("avg_tips", tips_df["avg_tips"] * 1.5),
    }
    results = {
        name: result
        for name, *result in collect_sorted_rows(compare_suites(baseline, modified))
    }
    assert results[borough_report.name] == [0, 4, 4, 0, None, False]
    assert results[hourly_report.name] == [5, 0, 0, 0, 0.0, True]
    assert results[HOURLY_SPEED.name] == [5, 0, 0, 0, 0.0, False]
    assert results[BOROUGH_TIPS.name] == [4, 0, 0, 4, 50.0, False]


def test_verification_reports_malformed_files_without_raising(spark, tmp_path):
    # Simulate malformed reports: a renamed column and a non-integer rate.
    malformed = {
        "1_trips_per_borough.csv": "borough,rides\nCentre,2\n",
        "3_trips_per_month.csv": "month,trips\nJANUARY,731.5\nFEBRUARY,365\nJULY,1\n",
    }
    for plan, files in (
        ("standard", STANDARD_FILES),
        ("optimized", OPTIMIZED_FILES | malformed),
    ):
        (tmp_path / plan).mkdir()
        for name, text in files.items():
            (tmp_path / plan / name).write_text(text)
    results = collect_sorted_rows(
        verify_runs(spark, str(tmp_path / "standard"), str(tmp_path / "optimized"))
    )
    assert [result for result in results if not result[-1]] == [
        ("1_trips_per_borough", 0, 4, 1, 0, None, False),
        ("3_trips_per_month", 3, 0, 0, 1, 0.0, False),
    ]


@pytest.mark.parametrize("other", ["JANUARY,", "JANUARY,12.5", "JANUARY,731.5"])
def test_unparseable_value_never_matches_and_missing_file_is_reported(
    spark, tmp_path, other
):
    # Simulate unparseable values and a missing report file.
    monthly_file = "3_trips_per_month.csv"
    runs = [("a", STANDARD_FILES, "JANUARY,731.5"), ("b", OPTIMIZED_FILES, other)]
    for plan, files, line in runs:
        (tmp_path / plan).mkdir()
        for name, text in (
            files | {monthly_file: f"month,trips\n{line}\nJULY,1\n"}
        ).items():
            (tmp_path / plan / name).write_text(text.replace("1,0,-4.0", "1,0,fast"))
    (tmp_path / "b" / "1_trips_per_borough.csv").unlink()
    assert collect_sorted_rows(
        verify_runs(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    ) == [
        ("1_trips_per_borough", 0, 4, 0, 0, None, False),
        ("2_trips_per_hour", 5, 0, 0, 0, 0.0, True),
        ("3_trips_per_month", 2, 0, 0, 1, 0.0, False),
        ("4_average_speed", 5, 0, 0, 1, 0.0, False),
        ("5_average_tips_by_borough", 4, 0, 0, 0, 0.0, True),
    ]


@pytest.fixture
def command_line(spark, configure):
    """Return a runner for ``main`` on the test session, restoring the time zone it changes."""
    configure("spark.sql.session.timeZone", "UTC")
    return lambda *args: main([str(arg) for arg in args])


def test_cli_publishes_and_verifies_both_plans(command_line, root, capsys):
    trip_path = write_file(root / "data" / "trips.parquet", TRIPS)
    command_line(
        "local", "-t", trip_path, "-z", root / "zones.csv", "-o", root / "standard"
    )
    command_line("bucket", root, "--optimized")
    assert read_folder_contents(root / "standard") == STANDARD_FILES
    assert read_folder_contents(root / "out") == OPTIMIZED_FILES
    command_line("verify", root / "standard", root / "out")
    assert capsys.readouterr().out.count("true") == len(STANDARD_FILES)


def test_cli_checks_and_conforms_any_folder_of_trip_files(
    command_line, tmp_path, capsys
):
    write_file(
        tmp_path / "in" / "2024-05.parquet", [in_text_layout(trip())], "trips_early"
    )
    write_file(tmp_path / "in" / "2024-06.parquet", [trip()])
    command_line("check", tmp_path / "in")
    assert "2024-05.parquet|drifted" in capsys.readouterr().out
    command_line("conform", tmp_path / "in", tmp_path / "table")
    expected_row = {name: trip()[name] for name in DECLARED_COLUMNS}
    actual = pq.read_table(tmp_path / "table").sort_by("source_table").to_pylist()
    assert actual == [
        {"source_table": name, **expected_row} for name in ("2024-05", "2024-06")
    ]


def test_cli_lists_jobs_and_writes_job_output(command_line, tmp_path, capsys):
    command_line("list")
    assert "Average trips per day by pickup hour." in capsys.readouterr().out
    data_dir = write_data_dir(tmp_path / "data", trips=TRIPS)
    command_line("job", "trips_per_month", data_dir, "-o", tmp_path / "out")
    output_table = pq.read_table(tmp_path / "out" / "trips_per_month.parquet")
    assert output_table["trips"].to_pylist() == [731, 365, 1]
