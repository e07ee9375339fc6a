"""Test publishing to a non-``file:`` URI, using a temporary directory mounted with ``viewfs:``."""

import uuid
from pathlib import Path

import pytest

from curbline.plans.sync import SyncResult, sync_csv_folder
from curbline.sources.csv_files import publish_csv, read_csv
from curbline.sources.filesystem import PublishError, Storage
from tests.assertions import collect_sorted_rows


@pytest.fixture
def store(tmp_path, configure) -> str:
    """Mount ``tmp_path`` with ViewFS and return the URI of its ``reports`` directory."""
    mount_table = f"store{uuid.uuid4().hex}"
    configure(f"fs.viewfs.mounttable.{mount_table}.link./mount", tmp_path.as_uri())
    return f"viewfs://{mount_table}/mount/reports"


@pytest.fixture
def break_renames(monkeypatch, tmp_path):
    """Return a callable that makes renames fail after deleting the target, as some stores do."""

    def failing_rename(_storage, _source, target):
        (tmp_path / "reports" / Path(target).name).unlink()
        raise OSError("made-up outage")

    return lambda: monkeypatch.setattr(Storage, "_rename_over", failing_rename)


def read_published_files(tmp_path: Path) -> dict[str, str | None]:
    entries = (tmp_path / "reports").glob("[!.]*")
    return {path.name: path.read_text() if path.is_file() else None for path in entries}


def sync_files(spark, store_uri: str, **files: list[int]) -> SyncResult:
    rows = [(f"{name}.csv", n) for name, values in files.items() for n in values]
    return sync_csv_folder(
        spark.createDataFrame(rows, "file_name string, n long"), store_uri, ["n"]
    )


def test_publish_and_republish(spark, store, tmp_path):
    for count in (3, 1):
        publish_csv(spark.range(count), f"{store}/report.csv", order_by=["id"])
        assert collect_sorted_rows(read_csv(spark, f"{store}/report.csv")) == [
            (str(n),) for n in range(count)
        ]
    assert read_published_files(tmp_path) == {"report.csv": "id\n0\n"}


def test_failed_rename_preserves_existing_and_staged_data(
    spark, store, tmp_path, break_renames
):
    publish_csv(spark.range(1), f"{store}/report.csv", order_by=["id"])
    break_renames()
    with pytest.raises(PublishError):
        publish_csv(spark.range(2), f"{store}/report.csv", order_by=["id"])
    assert collect_sorted_rows(read_csv(spark, f"{store}/report.csv")) == [("0",)]
    assert [part.read_text() for part in tmp_path.rglob("part-*.csv")] == ["id\n0\n1\n"]


def test_sync_updates_only_changed_files(spark, store, tmp_path):
    sync_files(spark, store, same=[1, 2], changed=[3], damaged=[4], obsolete=[5])
    original_stat = (tmp_path / "reports" / "same.csv").stat()
    (tmp_path / "reports" / "damaged.csv").write_text("wrong header\n4\n")

    updated_files = {"same": [2, 1], "changed": [3, 3], "damaged": [4], "new": [7, 6]}
    written, retired = sync_files(spark, store, **updated_files)
    assert (written, retired) == (
        ["changed.csv", "damaged.csv", "new.csv"],
        ["obsolete.csv"],
    )
    assert sync_files(spark, store, **updated_files) == ([], [])
    assert read_published_files(tmp_path) == {
        "same.csv": "n\n1\n2\n",
        "changed.csv": "n\n3\n3\n",
        "damaged.csv": "n\n4\n",
        "new.csv": "n\n6\n7\n",
        "_retired": None,
    }
    assert (
        tmp_path / "reports" / "same.csv"
    ).stat().st_mtime_ns == original_stat.st_mtime_ns
    assert [file.read_text() for file in tmp_path.rglob("obsolete.csv")] == ["n\n5\n"]


def test_rerun_completes_interrupted_sync(
    spark, store, tmp_path, break_renames, monkeypatch
):
    sync_files(spark, store, b=[1])
    break_renames()
    with pytest.raises(PublishError):
        sync_files(spark, store, a=[2], b=[3], c=[4])
    assert read_published_files(tmp_path) == {
        "a.csv": "n\n2\n",
        "b.csv": "n\n1\n",
        "_staging": None,
    }
    monkeypatch.undo()
    assert sync_files(spark, store, a=[2], b=[3], c=[4]).written == ["b.csv", "c.csv"]
    assert read_published_files(tmp_path) == {
        "a.csv": "n\n2\n",
        "b.csv": "n\n3\n",
        "c.csv": "n\n4\n",
    }
