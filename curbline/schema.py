"""Column names and schemas of the trip records and the zone lookup.

All timestamps are wall-clock times (``timestamp_ntz``) as recorded by the meter, with no time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
DISTANCE = "trip_distance"
PICKUP_ZONE = "pulocationid"
DROPOFF_ZONE = "dolocationid"
FARE = "fare_amount"
TIP = "tip_amount"
TOTAL = "total_amount"

FILE_MONTH = "file_month"
ISSUE = "issue_no"
ZONE_ID = "locationid"
DURATION = "duration_seconds"

ROUTE = [PICKUP_ZONE, DROPOFF_ZONE]
AMOUNTS = [FARE, TIP, TOTAL]

# Present only in the latest source schema.
CONGESTION_FEE = "cbd_congestion_fee"

# Values of ``payment_type``.
CARD_PAYMENT = 1
CASH_PAYMENT = 2

# These columns must be non-null for a trip to be usable in the reports.
REQUIRED_COLUMNS = [PICKUP_TIME, DROPOFF_TIME, DISTANCE, PICKUP_ZONE, DROPOFF_ZONE, TIP]

# Charges added to the fare, excluding the tip.
SURCHARGES = [
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]


def build_schema(fields: dict[str, DataType]) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_METER_FIELDS = {
    "vendorid": LongType(),
    PICKUP_TIME: TimestampNTZType(),
    DROPOFF_TIME: TimestampNTZType(),
    "passenger_count": DoubleType(),
    DISTANCE: DoubleType(),
    "ratecodeid": DoubleType(),
    "store_and_fwd_flag": StringType(),
    PICKUP_ZONE: LongType(),
    DROPOFF_ZONE: LongType(),
    "payment_type": LongType(),
    FARE: DoubleType(),
    "extra": DoubleType(),
    "mta_tax": DoubleType(),
    TIP: DoubleType(),
    "tolls_amount": DoubleType(),
    "improvement_surcharge": DoubleType(),
    TOTAL: DoubleType(),
    "congestion_surcharge": DoubleType(),
    "airport_fee": DoubleType(),
    FILE_MONTH: DateType(),
}

# The eight columns common to all trip file schemas.
DECLARED_COLUMNS = [PICKUP_TIME, DROPOFF_TIME, DISTANCE, *ROUTE, *AMOUNTS]
DECLARED_SCHEMA = build_schema({name: _METER_FIELDS[name] for name in DECLARED_COLUMNS})
DECLARED_SCHEMA_WITH_MONTH = build_schema(
    {name: _METER_FIELDS[name] for name in (FILE_MONTH, *DECLARED_COLUMNS)}
)
FEE_SCHEMA = StructType(
    [*DECLARED_SCHEMA_WITH_MONTH, StructField(CONGESTION_FEE, DoubleType())]
)

TRIP_SCHEMA = build_schema(_METER_FIELDS)
REISSUE_SCHEMA = build_schema({**_METER_FIELDS, ISSUE: IntegerType()})

ZONE_TEXTS = ["borough", "zone_name", "service_zone"]
_ZONE_FIELDS = {ZONE_ID: LongType(), **dict.fromkeys(ZONE_TEXTS, StringType())}

ZONE_SCHEMA = build_schema(_ZONE_FIELDS)
ZONE_LINE_SCHEMA = build_schema({"line_no": LongType(), "line_text": StringType()})
ZONE_UPDATE_SCHEMA = build_schema(
    {
        "update_id": LongType(),
        "effective_at": TimestampNTZType(),
        **_ZONE_FIELDS,
        "retired": BooleanType(),
    }
)
