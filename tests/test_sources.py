"""Test CSV publishing, the zone lookup and trip file readers, and the shared folder."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from curbline import workspace
from curbline.operators.conform import MissingColumnsError
from curbline.schema import PICKUP_TIME
from curbline.sources.csv_files import publish_csv, read_csv
from curbline.sources.filesystem import PublishError
from curbline.sources.trip_files import (
    read_declared_trips,
    read_drifted_trips,
    read_inferred_trips,
)
from curbline.sources.zone_files import publish_zone_csv, read_zone_csv
from tests.assertions import physical_plan, collect_sorted_rows
from tests.datasets import (
    make_df,
    make_edge_case_tables,
    to_recent_schema,
    trip,
    write_file,
)

# Synthetic labels covering the edge cases that CSV dialects handle differently.
LABELS = [
    "N/A",
    "null",
    "",
    " ",
    None,
    ' Pier "9", east\\west ',
    'ends in \\"',
    "Île",
    "#4",
    "two\nlines",
    "two\r\nlines",
    "return\r",
]
NUMBERS = [math.inf, -math.inf, math.nan, None, 0.1 + 0.2, 1e-300]


def test_csv_round_trip_preserves_all_values(spark, tmp_path, configure):
    configure("spark.sql.files.maxRecordsPerFile", 5)
    rows = [(n, label, NUMBERS[n % len(NUMBERS)]) for n, label in enumerate(LABELS)]
    df = spark.createDataFrame(
        rows[::-1], "n long, label string, value double"
    ).repartition(3)
    path = (tmp_path / "report.csv").as_uri()
    publish_csv(df, path, order_by=["n"])
    actual = read_csv(spark, path, df.schema).collect()
    assert repr([tuple(row) for row in actual]) == repr(rows)
    assert [file.name for file in tmp_path.iterdir()] == ["report.csv"]


def test_publish_overwrites_file_with_existing_checksum(spark, tmp_path):
    spark.range(5).coalesce(1).write.csv(str(tmp_path / "old"), header=True)
    (existing_file,) = (tmp_path / "old").glob("part-*.csv")
    assert existing_file.with_name(f".{existing_file.name}.crc").exists()
    publish_csv(spark.range(7, 9), str(existing_file), order_by=["id"])
    assert collect_sorted_rows(read_csv(spark, str(existing_file))) == [("7",), ("8",)]


def test_failed_publish_preserves_staged_data_and_conflicting_directory(
    spark, tmp_path
):
    existing_file = tmp_path / "report.csv" / "keep.txt"
    existing_file.parent.mkdir()
    existing_file.write_text("keep")
    with pytest.raises(PublishError) as exc_info:
        publish_csv(spark.range(2), str(tmp_path / "report.csv"), order_by=["id"])
    (staged_file,) = Path(exc_info.value.staging).glob("part-*.csv")
    assert staged_file.read_text() == "id\n0\n1\n"
    assert existing_file.read_text() == "keep"


def test_lookup_round_trips_through_csv(spark, tmp_path):
    zones_df = make_df(spark, make_edge_case_tables()["zones"], "zones")
    publish_zone_csv(zones_df, str(tmp_path / "zones.csv"))
    assert collect_sorted_rows(
        read_zone_csv(spark, str(tmp_path / "zones.csv"))
    ) == collect_sorted_rows(zones_df)


def test_lookup_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "zones.csv").write_text("BOROUGH,notes,locationid\nCentre,x,4\n")
    assert collect_sorted_rows(read_zone_csv(spark, str(tmp_path / "zones.csv"))) == [
        (4, "Centre", None, None)
    ]


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        (
            "LocationID,Zone\n4,Market\n",
            MissingColumnsError,
            "lacks the columns Borough",
        ),
        (
            "LocationID,Borough\nfour,Centre\n",
            SparkRuntimeException,
            "bad zone id four",
        ),
    ],
)
def test_malformed_lookup_is_rejected(spark, tmp_path, text, error, message):
    (tmp_path / "zones.csv").write_text(text)
    with pytest.raises(error, match=message):
        read_zone_csv(spark, str(tmp_path / "zones.csv")).collect()


def test_files_with_same_schema_share_one_scan_and_keep_source_names(spark, tmp_path):
    names = ["2024-01", "2024-02 late+100%", "2024.03"]
    for name in names:
        write_file(tmp_path / f"{name}.parquet", [trip()])
    trips_df = read_drifted_trips(spark, str(tmp_path))
    assert collect_sorted_rows(trips_df.select("source_table")) == [
        (name,) for name in names
    ]
    assert "Union" not in physical_plan(trips_df)


def test_schema_inference_preserves_source_types(spark, tmp_path):
    trips_df = read_inferred_trips(
        spark, write_file(tmp_path / "new.parquet", [], "trips_recent")
    )
    assert dict(trips_df.dtypes)["pulocationid"] == "int"
    assert not {"vendorid", "cbd_congestion_fee"} & set(trips_df.columns)


@pytest.mark.parametrize("encoding", ["INT96", "TIMESTAMP_MICROS", "TIMESTAMP_MILLIS"])
def test_timestamps_are_read_as_utc_in_any_encoding(
    spark, tmp_path, configure, encoding
):
    configure("spark.sql.parquet.outputTimestampType", encoding)
    row = trip("2024-03-10 02:30")
    path = str(tmp_path / "new.parquet")
    make_df(spark, [to_recent_schema(row)], "trips_recent").write.parquet(path)
    for trips_df in (
        read_declared_trips(spark, path),
        read_drifted_trips(spark, str(tmp_path)),
    ):
        assert collect_sorted_rows(trips_df.select(PICKUP_TIME)) == [
            (row[PICKUP_TIME],)
        ]


def test_intermediate_data_is_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    (materialized_file,) = workspace.materialize(
        spark.range(1).coalesce(1), "example"
    ).inputFiles()
    assert shared_folder in materialized_file
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
