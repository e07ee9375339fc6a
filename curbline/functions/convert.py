"""Cast the source types in trip files to the types of the declared schema.

Values that cannot be cast become null, so a malformed record never fails a load.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from curbline.functions.clock import utc_wall_clock

# Match only yyyy-MM-dd HH:mm:ss, since a plain cast would accept many other formats.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column from ``source_type`` to ``target_type``."""
    if source_type == target_type:
        return value
    if isinstance(target_type, TimestampNTZType):
        return _to_timestamp_ntz(value, source_type)
    if isinstance(target_type, LongType) and isinstance(
        source_type, FloatType | DoubleType
    ):
        # try_cast would clamp 2**63 to the maximum long instead of returning null.
        return F.when(value < 2.0**63, value.try_cast(target_type))
    return value.try_cast(target_type)


def _to_timestamp_ntz(value: Column, source_type: DataType) -> Column:
    if isinstance(source_type, TimestampType):
        return utc_wall_clock(value)
    if isinstance(source_type, StringType):
        text = F.trim(value)
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    return value.try_cast("timestamp_ntz")
