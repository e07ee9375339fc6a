"""Wall-clock timestamp arithmetic that ignores daylight saving time and the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone even for
``timestamp_ntz`` values, and ``hour`` and timestamp subtraction each cost as much as reading the
row. This module uses integer arithmetic on microseconds instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbline.functions.numeric import floor_quotient

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
MICROS_PER_MINUTE = SECONDS_PER_MINUTE * MICROS_PER_SECOND
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = HOURS_PER_DAY * MICROS_PER_HOUR

# Month names used in reports, in calendar order.
MONTH_NAMES = [
    "JANUARY",
    "FEBRUARY",
    "MARCH",
    "APRIL",
    "MAY",
    "JUNE",
    "JULY",
    "AUGUST",
    "SEPTEMBER",
    "OCTOBER",
    "NOVEMBER",
    "DECEMBER",
]

# With a format, ``to_timestamp_ltz`` and ``to_timestamp_ntz`` convert between LTZ and NTZ and keep
# the underlying microseconds. Without one, they apply the session time zone offset. This behavior
# is undocumented, so the package is pinned to the Spark release line it is tested against.
_FORMAT = "yyyy-MM-dd HH:mm:ss"


def epoch_micros(timestamp: Column) -> Column:
    """Convert a wall-clock timestamp to microseconds since 1970-01-01 00:00:00."""
    return F.unix_micros(F.to_timestamp_ltz(timestamp, F.lit(_FORMAT)))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a wall-clock timestamp. Inverse of ``epoch_micros``."""
    return utc_wall_clock(F.timestamp_micros(micros))


def utc_wall_clock(instant: Column) -> Column:
    """Convert ``instant`` to a ``timestamp_ntz`` in UTC."""
    return F.to_timestamp_ntz(instant, F.lit(_FORMAT))


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.expr(f"INTERVAL '{count:d}' SECOND")


def micros_between(start: Column, end: Column) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed number of seconds from ``start`` to ``end``, truncated toward zero."""
    return _integer_divide(micros_between(start, end), MICROS_PER_SECOND)


def days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods, e.g. 23:00 on the 1st to 01:00 on the 3rd is one day."""
    return _integer_divide(micros_between(start, end), MICROS_PER_DAY)


def years_between(start: Column, end: Column) -> Column:
    """Count full calendar years, accounting for time of day. Feb 29 to the next Feb 28 is 0."""
    start_date = start.cast("date")
    end_date = F.date_add(start_date, days_between(start, end).cast("int"))
    return _integer_divide(_yyyymmdd(end_date) - _yyyymmdd(start_date), 10_000)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _yyyymmdd(date: Column) -> Column:
    return F.year(date).cast("long") * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def hour_of_day(micros: Column) -> Column:
    """Extract the hour (0-23) from epoch microseconds."""
    return _integer_divide(F.pmod(micros, F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast(
        "int"
    )


def hour_of(timestamp: Column) -> Column:
    """Extract the hour (0-23) from ``timestamp``."""
    return hour_of_day(epoch_micros(timestamp))


def date_of(timestamp: Column) -> Column:
    """Extract the calendar date from ``timestamp``."""
    return F.date_from_unix_date(
        floor_quotient(epoch_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def month_start(date: Column) -> Column:
    """Truncate ``date`` to the first day of its month."""
    return F.trunc(date, "month")


def month_index(date: Column) -> Column:
    """Return a sequential month index for ``date`` that increases by one each month."""
    return F.year(date) * len(MONTH_NAMES) + F.month(date)


def month_name(number: Column) -> Column:
    """Return the name for a month number (1-12), or null if it is out of range."""
    return F.get(F.lit(MONTH_NAMES), number - 1)


def month_number(name: Column) -> Column:
    """Return the number for a month name, or null if unknown. Useful as a calendar sort key."""
    return F.nullifzero(F.array_position(F.lit(MONTH_NAMES), name)).cast("int")


def day_of_week(date: Column) -> Column:
    """Return the ISO day of week (Monday is 1, Sunday is 7)."""
    return F.weekday(date) + 1


def hours_of_day() -> Column:
    """Return an array of the hours 0 to 23."""
    return F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))
