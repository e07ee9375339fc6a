"""Small trip and zone tables for the tests. All values, including invalid ones, are synthetic."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from curbline import schema
from curbline.schema import (
    DISTANCE,
    DROPOFF_TIME,
    DROPOFF_ZONE,
    FARE,
    FILE_MONTH,
    ISSUE,
    PICKUP_TIME,
    PICKUP_ZONE,
    ROUTE,
    TIP,
    TOTAL,
)

TIMESTAMP_COLUMNS = [PICKUP_TIME, DROPOFF_TIME]
_TRIP_TYPES = {field.name: field.dataType for field in schema.TRIP_SCHEMA}

SCHEMAS = {
    "trips": schema.TRIP_SCHEMA,
    "trips_early": schema.build_schema(
        dict(reversed(_TRIP_TYPES.items()))
        | dict.fromkeys(TIMESTAMP_COLUMNS, StringType())
        | dict.fromkeys(ROUTE, DoubleType())
        | {DISTANCE: FloatType(), "trip_type": DoubleType()}
    ),
    "trips_recent": schema.build_schema(
        _TRIP_TYPES
        | dict.fromkeys(TIMESTAMP_COLUMNS, TimestampType())
        | dict.fromkeys(ROUTE, IntegerType())
        | {"cbd_congestion_fee": DoubleType()}
    ),
    "trip_reissues": schema.REISSUE_SCHEMA,
    "zones": schema.ZONE_SCHEMA,
    "zone_csv_lines": schema.ZONE_LINE_SCHEMA,
    "zone_updates": schema.ZONE_UPDATE_SCHEMA,
}


def trip(
    pickup="2024-01-10 08:00", seconds=600, miles=2.0, route=(1, 2), tip=1.0, **columns
):
    """Build a trip row. By default it is usable and its file month is its pickup month."""
    pickup_time = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        PICKUP_TIME: pickup_time,
        DROPOFF_TIME: pickup_time + timedelta(seconds=seconds),
        DISTANCE: miles,
        PICKUP_ZONE: route[0],
        DROPOFF_ZONE: route[1],
        FARE: 10.0,
        TIP: tip,
        TOTAL: 11.0,
        "passenger_count": 1.0,
        FILE_MONTH: pickup_time.date().replace(day=1),
        **columns,
    }


def in_text_layout(row: dict) -> dict:
    """Convert a trip to a ``trips_early`` row, with timestamps as strings."""
    return row | {
        name: row[name] and f"{row[name]:%Y-%m-%d %H:%M:%S}"
        for name in TIMESTAMP_COLUMNS
    }


def to_recent_schema(row: dict) -> dict:
    """Convert a trip to a ``trips_recent`` row, with timestamps marked as UTC."""
    return row | {
        name: row[name] and row[name].replace(tzinfo=timezone.utc)
        for name in TIMESTAMP_COLUMNS
    }


def make_zone(zone_id, borough, name=None, service_zone=None):
    """Build a zone lookup row."""
    return dict(zip(schema.ZONE_SCHEMA.names, (zone_id, borough, name, service_zone)))


def update(update_id, zone_id, effective_at, borough, retired=False):
    """Build a ``zone_updates`` row."""
    effective_time = effective_at and datetime.fromisoformat(effective_at)
    row = make_zone(zone_id, borough, f"Amended {update_id}")
    return {
        **row,
        "update_id": update_id,
        "effective_at": effective_time,
        "retired": retired,
    }


def make_arrow_table(rows: list[dict], table_name: str = "trips") -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_df(
    spark: SparkSession, rows: list[dict], table_name: str = "trips"
) -> DataFrame:
    """Create a DataFrame from the rows with the schema of ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(rows, table_name), SCHEMAS[table_name]
    )


def write_file(path: Path, rows: list[dict], table_name: str = "trips") -> str:
    """Write the rows as one Parquet file with the schema of ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, table_name), path, row_group_size=500)
    return str(path)


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to ``folder``; any table not provided is written empty."""
    for name in SCHEMAS:
        write_file(folder / f"{name}.parquet", tables.get(name, []), name)
    return str(folder)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with frequent edge cases and heavy skew: one record is a third of the trips."""
    rng = random.Random(11)
    months = [
        date(*month, 1)
        for month in ((2023, 2), (2023, 3), (2023, 11), (2024, 2), (2024, 3))
    ]
    trips = [
        _make_dirty_trip(rng, rng.choice(months)) for _ in range(1500)
    ] + _make_edge_case_trips()
    trips += [
        dict(row, **{TOTAL: -(row[TOTAL] or 0)}) for row in rng.choices(trips, k=120)
    ]
    trips += [
        dict(row, **{FILE_MONTH: rng.choice(months)})
        for row in rng.choices(trips, k=120)
    ]
    trips += [trip("2023-03-12 02:30:00", 2400, route=(1, 1))] * (len(trips) // 2)
    rng.shuffle(trips)
    return {
        "trips": trips,
        "trips_early": [_make_early_trip(rng) for _ in range(400)],
        "trips_recent": [
            to_recent_schema(_make_dirty_trip(rng, date(2025, 3, 1)))
            for _ in range(400)
        ],
        "trip_reissues": _make_reissues(rng, trips),
        "zones": _ZONES,
        "zone_csv_lines": [
            {"line_no": n, "line_text": text} for n, text in enumerate(_ZONE_LINES)
        ],
        "zone_updates": _UPDATES,
    }


def _make_dirty_trip(rng: random.Random, month: date) -> dict:
    day_offset = rng.choice([0] * 18 + [-40, 35])
    pickup_time = datetime.combine(month, datetime.min.time()) + timedelta(
        days=rng.randrange(14) + day_offset,
        minutes=15 * rng.randrange(88) - 60,
        microseconds=rng.choice([0, 0, 0, 1, 500_000]),
    )
    boundary_durations = [-1.5, 0, 59.9, 60, 900, 3600, 10800.9, 86400]
    seconds = rng.choice([*boundary_durations, *rng.sample(range(2000), 16)])
    route = rng.choices(
        [1, 2, 3, 4, 5, 6, 7, 8, 0, -1, 99], [12, 5, 3, 2, 2, *[1] * 6], k=2
    )
    miles = rng.choice(
        [0.0, -3.0, 100.0, 5000.0, *(rng.randrange(1, 60) / 4 for _ in range(30))]
    )
    fare = rng.choice([0, 2, 300, *rng.sample(range(8, 30), 12)])
    tip = rng.randrange(-1, 24) / 4
    amounts = {
        FARE: fare,
        "extra": 0.5,
        TOTAL: fare + tip + rng.choice([0.5, 0.5, 0.5, 3]),
    }
    codes = {
        "payment_type": rng.choice([1, 1, 2, None]),
        "ratecodeid": rng.choice([1, 1, 2, None]),
    }
    row = trip(
        pickup_time, seconds, miles, route, tip, **amounts, **codes, file_month=month
    )
    if pickup_time.hour == 4:
        non_finite = rng.choice([math.nan, math.inf, -math.inf])
        row[rng.choice([DISTANCE, FARE, TOTAL, "extra"])] = non_finite
    if rng.random() < 0.1:
        row[rng.choice([*schema.DECLARED_COLUMNS, "extra"])] = None
    return row


def _make_edge_case_trips() -> list[dict]:
    return [
        trip("2023-03-05 21:10", 0, 0.0, (3, 3)),
        trip("2023-03-05 22:10", 0, -2.0, (3, 3)),
        trip("2023-03-20 23:30", 1800),
        trip("2023-11-05 01:30", 3600, route=(1, 6), tip=math.nan),
        trip("2020-02-29 12:00", file_month=date(2023, 2, 1)),
        trip("1969-12-31 23:52:30", route=(4, 4), file_month=date(2023, 11, 1)),
        trip("1970-01-01 00:07:30", route=(4, 4), file_month=date(2023, 11, 1)),
        trip("2023-07-04 12:00", tip=None),
        trip("2024-02-10 10:00", route=(2**63 - 1, -(2**63))),
    ]


def _make_early_trip(rng: random.Random) -> dict:
    malformed_timestamps = [
        "",
        "2022-02-30 10:00:00",
        "2022-11-01 25:00:00",
        "2022-11-01T10:00:00",
        "2022-11-1 9:00:00",
        "2022-11-01 10:00:00.5",
        "\t2022-11-01 10:00:00",
        "2022-11-01 10:00:00\n",
        "0000-01-01 00:00:00",
        "11/01/2022 10:00",
        "fault " * 1000,
    ]
    row = in_text_layout(_make_dirty_trip(rng, date(2022, 11, 1)))
    for name in TIMESTAMP_COLUMNS:
        text = row[name] and rng.choice(["{}", " {}  "]).format(row[name])
        row[name] = rng.choice(malformed_timestamps) if rng.random() < 0.15 else text
    if rng.random() < 0.2:
        row[rng.choice(ROUTE)] = rng.choice(
            [1.9, -1.9, math.nan, math.inf, 2.0**63, -1e30]
        )
    row[DISTANCE] = row[DISTANCE] and row[DISTANCE] + 0.1
    return row


def _make_reissues(rng: random.Random, trips: list[dict]) -> list[dict]:
    rows = []
    for month, issue in (
        (date(2024, 2, 1), 3),
        (date(2024, 2, 1), 2),
        (date(2022, 11, 1), 2),
    ):
        sampled = [
            row for row in trips if row[FILE_MONTH] == month and rng.random() < 0.9
        ]
        corrected = [
            dict(row, **{TIP: 9.0}) if rng.random() < 0.1 else row for row in sampled
        ]
        added = [_make_dirty_trip(rng, month) for _ in range(30)]
        rows += [dict(row, **{ISSUE: issue}) for row in corrected + added]
    return rows


_ZONES = [
    make_zone(1, "Centre", ' Pier "9", east\\west ', "Core"),
    make_zone(1, "Centre", ' Pier "9", east\\west ', "Core"),
    make_zone(2, "Upper Town", "Two\nlines", "Outer"),
    make_zone(2, "Île Verte", "Quay", None),
    make_zone(3, "Centre ", "", "Core"),
    make_zone(3, None, None, "Core"),
    make_zone(4, "N/A", "#4", None),
    make_zone(5, None, "null", "Outer"),
    make_zone(6, "Unknown", "Long " * 2000, None),
    make_zone(7, "", "NaN", ""),
    make_zone(50, "No Trips", "Quiet", "Outer"),
]

_UPDATES = [
    update(1, 1, "2023-11-01 00:00", "Upper Town"),
    update(2, 1, "2023-03-12 02:30", "First of a tie"),
    update(3, 1, "2023-03-12 02:30", "Second of a tie"),
    update(4, 2, "2023-03-05 00:00", "Gone", retired=True),
    update(5, 2, "2024-02-05 00:00", "Back", retired=None),
    update(6, 3, None, "Never"),
    update(7, 4, "2024-01-01 00:00", None),
    update(8, 8, "2023-06-01 00:00", "New"),
    update(9, 6, "2023-06-01 00:00", "Gone", retired=True),
    update(10, 77, "2023-06-01 00:00", None, retired=True),
]

_ZONE_LINES = [
    '"LocationID","Borough","Zone","service_zone"\r',
    '1,"Centre","Pier ""9"", east\\","Core"\r',
    '"2", Île ,,""\r',
    '-3,N/A,"""",Unknown',
    "007,a,b,c\r\r",
    "\r",
    "",
    "4,too,few\r",
    "5,one,too,many,fields\r",
    '6,stray"quote,b,c\r',
    '7,"open,b,c\r',
    '8,"closed" early,b,c\r',
    " 9,a,b,c\r",
    "+10,a,b,c\r",
    "11.0,a,b,c\r",
    "١٢,a,b,c\r",
    ",a,b,c\r",
    "9223372036854775807,a,b,c\r",
    "9223372036854775808,a,b,c\r",
    '13,a,"' + 'long, ""name"" ' * 20_000 + '",c\r',
]
