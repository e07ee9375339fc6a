"""Pure Python trip helpers for brute-force reference implementations of jobs with no SQL equivalent."""

import math
from collections import Counter

import pyarrow.parquet as pq

from curbline.schema import DISTANCE, DROPOFF_TIME, FILE_MONTH, PICKUP_TIME, ROUTE


def read_rows(data_dir: str, table: str = "trips") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def drop_null_rows(rows: list[dict], *columns: str) -> list[dict]:
    """Drop rows with a null in any of the given columns."""
    return [row for row in rows if all(row[column] is not None for column in columns)]


def filter_plausible_trips(rows: list[dict]) -> list[dict]:
    """Add a ``seconds`` duration and keep trips of 1 minute to 3 hours and (0, 100] miles."""
    with_duration = [
        {
            **row,
            "seconds": math.trunc(
                (row[DROPOFF_TIME] - row[PICKUP_TIME]).total_seconds()
            ),
        }
        for row in drop_null_rows(rows, PICKUP_TIME, DROPOFF_TIME, DISTANCE)
    ]
    return [
        row
        for row in with_duration
        if 60 <= row["seconds"] <= 10_800 and 0 < row[DISTANCE] <= 100
    ]


def count_routes(rows: list[dict]) -> Counter:
    return Counter(
        tuple(row[column] for column in ROUTE) for row in drop_null_rows(rows, *ROUTE)
    )


def get_first_holdout_month(rows: list[dict]):
    """Return the earliest of the three most recent file months."""
    return sorted({row[FILE_MONTH] for row in rows})[-3:][0]
