"""Small corpora for the tests. All texts, including malformed ones, are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

_DOCUMENTS = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = [
    "doc",
    "row",
    "lot",
    "group",
    "hash",
    "digest",
    "hits",
    "hits_key",
    "repeats",
    "chosen",
    "content",
    "verdict",
    "score",
    "held_out",
    "n_words",
    "words",
    "count",
    "size",
    "uri",
    "range_uri",
    "first_slot",
    "_metadata",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate one line of random words. Lines from different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=5)) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_edge_case_rows() -> Rows:
    """Build edge cases: nulls, blank and long texts, duplicate rows and ids, special characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c \n"),
        (4, generate_text(4, 80)),
        (4, generate_text(4, 80)),
        (5, generate_text(5, 60)),
        (5, generate_text(50, 70)),
        (None, generate_text(6, 60)),
        (None, None),
        (-8, "One"),
        (9, "É é İ ΟΔΟΣ a b c d e\x1cf \x00 😀 <|endoftext|> it's  \n\n  x\u0085 y "),
        (10, "\n".join(generate_text(1000 + line, 12) for line in range(5000))),
        (2**62, generate_text(11, 55) + "\r\n\r\n" + generate_text(11, 55)),
    ]


def make_arrow_documents(rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_DOCUMENTS.names, row)) for row in rows], _DOCUMENTS
    )


def documents(spark: SparkSession, rows: Rows, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in ``CLASHING_NAMES``."""
    docs = spark.createDataFrame(make_arrow_documents(rows)).repartition(partitions)
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def make_benchmark_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return documents(spark, rows, partitions=1).withColumnRenamed("doc_id", "item_id")


def read_stored_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read the (id, text) tuples of a table in ``data_dir``."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table.column(0).to_pylist(), table["text"].to_pylist()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last, in the same order as ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_extra_columns_intact(docs: DataFrame) -> None:
    extras = docs.toArrow().select(CLASHING_NAMES).to_pylist()
    assert all(list(row.values()) == CLASHING_NAMES for row in extras)
