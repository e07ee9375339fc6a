"""Read, write and parse the zone lookup CSV file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.operators.conform import MissingColumnsError
from curbline.schema import ZONE_ID, ZONE_TEXTS
from curbline.sources.csv_files import publish_csv, read_csv

# Maps each zone table column to its header in the lookup file.
ZONE_HEADERS = {
    ZONE_ID: "LocationID",
    "borough": "Borough",
    "zone_name": "Zone",
    "service_zone": "service_zone",
}

# A field is either fully quoted or contains no quotes. Possessive quantifiers keep matching time
# linear and stack depth constant, regardless of line length.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(ZONE_HEADERS)) + r"\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup file, matching columns by header. Only the ID and borough are required.

    A non-integer ID fails the job, since that zone's trips would otherwise be silently dropped.
    Use ``parse_zone_lines`` to recover the valid records from a corrupt file.
    """
    raw_df = read_csv(spark, path)
    columns_by_header = {header.lower(): raw_df[header] for header in raw_df.columns}
    columns = {
        name: columns_by_header.get(header.lower())
        for name, header in ZONE_HEADERS.items()
    }
    missing_headers = [
        ZONE_HEADERS[name] for name in (ZONE_ID, "borough") if columns[name] is None
    ]
    if missing_headers:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_headers)}"
        )
    invalid_id_error = F.raise_error(
        F.concat_ws(" ", F.lit(f"{path} has the bad zone id"), columns[ZONE_ID])
    )
    return raw_df.select(
        F.coalesce(columns[ZONE_ID].try_cast("long"), invalid_id_error).alias(ZONE_ID),
        *(F.lit(columns[name]).cast("string").alias(name) for name in ZONE_TEXTS),
    )


def publish_zone_csv(zones_df: DataFrame, path: str) -> None:
    """Write a zone table as a single lookup file readable by ``read_zone_csv`` and report runs."""
    output_df = zones_df.select(
        *(F.col(name).alias(header) for name, header in ZONE_HEADERS.items())
    )
    publish_csv(output_df, path, order_by=output_df.columns)


def parse_zone_lines(lines_df: DataFrame) -> DataFrame:
    """Add the four zone columns parsed from ``line_text``. The ID is null for malformed lines.

    Unlike Spark's CSV parser, which repairs stray quotes and pads short lines, this requires
    exactly four well-formed fields, the first being a 64-bit integer. Empty fields become null.
    """
    record = F.regexp_replace("line_text", r"\r\z", "")
    zone_id, *text_columns = (
        _unquote_field(F.regexp_extract(record, _RECORD_PATTERN, group))
        for group in range(1, len(ZONE_HEADERS) + 1)
    )
    return lines_df.withColumns(
        {
            ZONE_ID: F.when(zone_id.rlike(_INTEGER_PATTERN), zone_id.try_cast("long")),
            **dict(zip(ZONE_TEXTS, text_columns)),
        }
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"|"\z', "")
    return F.nullif(F.replace(unquoted, F.lit('""'), F.lit('"')), F.lit(""))
