"""Change the number or the sizes of a dataset's shards while moving the fewest bytes.

A shard is a list of Parquet files, and a manifest maps files to shards. Given the current shard
sizes and target capacities, a minimum-cost flow determines how many bytes move between shards.
Each transfer becomes a block of consecutive rows from the end of its source shard, and only the
files that overlap such a block are rewritten. Texts are never shuffled, and only per-file
statistics are collected to the driver.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.llm.documents import unique_column_name, text_or_empty
from curbline.llm.min_cost_flow import FlowNetwork
from curbline.operators.lookup import Lookup
from curbline.workspace import materialize

_ROW_BYTES = 8
_ROWS_PER_STRIPE = 256


@dataclass(frozen=True)
class ShardFile:
    """A manifest entry. A shard consists of the rows of its files, in manifest order."""

    shard: int
    uri: str
    rows: int
    size: int


@dataclass(frozen=True)
class Transfer:
    """A block of ``size`` bytes assigned from shard ``old`` to shard ``new``."""

    old: int
    new: int
    size: int


def row_size() -> Column:
    """Return the row size in bytes: the text's UTF-8 length (0 if null) plus 8 for the id."""
    return F.octet_length(text_or_empty()).cast("long") + _ROW_BYTES


def build_manifest(spark: SparkSession, path: str, shards: int) -> list[ShardFile]:
    """Assign a Parquet table's files round-robin, in name order, to at most ``shards`` shards."""
    file_stats = _collect_file_stats(spark.read.parquet(path))
    return [ShardFile(index % shards, *stats) for index, stats in enumerate(file_stats)]


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    sites: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Return the minimum-cost transfers from old to new shards, including blocks left in place.

    Each byte costs 0 if it stays in its shard and 1 if it moves, plus 1 if ``sites`` maps the two
    shards to different locations, such as racks or regions. An old shard with no target capacity
    is drained.
    """
    total = sum(sizes.values())
    if total > sum(capacities):
        raise ValueError(
            f"{total} bytes do not fit into a capacity of {sum(capacities)}"
        )
    shard_sites = {
        shard: (sites or {}).get(shard, "")
        for shard in {*sizes, *range(len(capacities))}
    }

    # Route transfers through one hub per site to keep the arc count linear in the shard count.
    network = FlowNetwork("supply", "demand")
    for shard, size in sorted(sizes.items()):
        network.add_arc("supply", ("old", shard), size)
        network.add_arc(("old", shard), ("new", shard), size)
        network.add_arc(("old", shard), ("leaving", shard_sites[shard]), size, cost=1)
    for site in sorted(set(shard_sites.values())):
        network.add_arc(("leaving", site), ("arriving", site), total)
        network.add_arc(("leaving", site), "between sites", total, cost=1)
        network.add_arc("between sites", ("arriving", site), total)
    for shard, capacity in enumerate(capacities):
        network.add_arc(("arriving", shard_sites[shard]), ("new", shard), capacity)
        network.add_arc(("new", shard), "demand", capacity)
    return [
        Transfer(path[1][1], path[-2][1], size)
        for path, size in network.cheapest_flow()
    ]


def reshard(
    spark: SparkSession,
    manifest: Sequence[ShardFile],
    weights: Sequence[int],
    output_dir: str,
    sites: Mapping[int, str] | None = None,
) -> list[ShardFile]:
    """Redistribute rows into shards with byte sizes proportional to ``weights``.

    Returns the new manifest. Each row is assigned to the block containing its midpoint byte, so
    block boundaries are off by at most half a row. All rows and columns are preserved regardless
    of id and text; duplicate texts are not co-located. With fewer rows than shards, some shards
    have no files.

    Rewritten files go to ``output_dir``, which must not exist yet. Existing files are not modified,
    so the old manifest stays valid until its owner retires it.
    """
    if not weights or min(weights) < 0 or not any(weights):
        raise ValueError("Weights must not be negative, and one must be positive")
    sizes = Counter()
    for file in manifest:
        sizes[file.shard] += file.size
    capacities = [-(-sizes.total() * weight // sum(weights)) for weight in weights]
    blocks = _blocks_by_file(manifest, plan_transfers(sizes, capacities, sites))
    affected_files = [
        file for file in manifest if {b["shard"] for b in blocks[file]} != {file.shard}
    ]
    if not affected_files:
        return list(manifest)

    df = _read_files(spark, affected_files)
    ranges = _row_ranges(
        df, [block for file in affected_files for block in blocks[file]]
    )
    shard_col = unique_column_name(df, "shard")
    _join_row_ranges(df, ranges, {"shard": shard_col}).write.parquet(
        output_dir, partitionBy=shard_col
    )

    output_stats = _collect_file_stats(spark.read.schema(df.schema).parquet(output_dir))
    shard_pattern = re.compile(rf"/{shard_col}=(\d+)/[^/]+$")
    unchanged_files = set(manifest).difference(affected_files)
    return [
        *(file for file in manifest if file in unchanged_files),
        *(
            ShardFile(int(shard_pattern.search(uri)[1]), uri, *stats)
            for uri, *stats in output_stats
        ),
    ]


def read_shards(spark: SparkSession, manifest: Sequence[ShardFile]) -> DataFrame:
    """Read a manifest's rows, adding ``shard`` and ``slot``, a contiguous 0-based index per shard.

    Existing columns with these names are replaced. An empty manifest returns an empty DataFrame
    with the document schema.
    """
    if not manifest:
        return spark.createDataFrame(
            [], "doc_id long, text string, shard int, slot long"
        )
    row_offsets, file_ranges = Counter(), []
    for file in manifest:
        full_range = {"uri": file.uri, "first": 0, "last": file.rows - 1}
        file_ranges.append(
            {**full_range, "shard": file.shard, "slot": row_offsets[file.shard]}
        )
        row_offsets[file.shard] += file.rows
    df = _read_files(spark, manifest)
    offset_col = unique_column_name(df, "first_slot")
    indexed = df.withColumn("slot", df.metadataColumn("_metadata")["row_index"]).drop(
        "shard"
    )
    aliases = {"shard": "shard", "slot": offset_col}
    joined = _join_row_ranges(indexed, _create_dataframe(spark, file_ranges), aliases)
    updates = {
        "shard": F.col("shard").cast("int"),
        "slot": F.col("slot") + F.col(offset_col),
    }
    return joined.withColumns(updates).drop(offset_col)


def write_manifest(
    spark: SparkSession, manifest: Sequence[ShardFile], path: str
) -> None:
    """Write a manifest as a single-file Parquet table to ``path``, which must not exist yet."""
    entries = [(i, f.shard, f.uri, f.rows, f.size) for i, f in enumerate(manifest)]
    schema = "position long, shard int, uri string, rows long, size long"
    spark.createDataFrame(entries, schema).repartition(1).write.parquet(path)


def read_manifest(spark: SparkSession, path: str) -> list[ShardFile]:
    """Read a manifest written by ``write_manifest``."""
    return [
        ShardFile(*entry[1:]) for entry in sorted(spark.read.parquet(path).collect())
    ]


def _blocks_by_file(
    manifest: Sequence[ShardFile], transfers: Sequence[Transfer]
) -> dict[ShardFile, list[dict]]:
    """Split each file into byte ranges by target shard. A shard's retained bytes come first."""
    pending = defaultdict(list)
    for transfer in sorted(transfers, key=lambda t: (t.new == t.old, -t.new)):
        pending[transfer.old].append((transfer.new, transfer.size))
    blocks = defaultdict(list)
    for file in manifest:
        start = 0
        while start < file.size:
            shard, size = pending[file.shard].pop()
            stop = min(start + size, file.size)
            if stop < start + size:
                pending[file.shard].append((shard, start + size - stop))
            blocks[file].append(
                {"uri": file.uri, "start": start, "stop": stop, "shard": shard}
            )
            start = stop
    return blocks


def _row_ranges(df: DataFrame, blocks: list[dict]) -> DataFrame:
    """Convert each block's byte range to a row range: ``uri``, ``shard``, ``first`` and ``last``.

    Byte offsets use a two-level prefix sum, within and across stripes of rows, so that no task
    sorts the rows of a whole file.
    """
    uri, row_index = _file_position_columns(df)
    stripe = F.floor(row_index / _ROWS_PER_STRIPE).alias("stripe")
    sizes = df.select(
        uri.alias("uri"), stripe, row_index.alias("row"), row_size().alias("size")
    )
    sizes = materialize(sizes, "row-sizes")

    def byte_offset(partition_by: list[str], order_by: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col("size")

    stripes = sizes.groupBy("uri", "stripe").agg(F.sum("size").alias("size"))
    stripes = stripes.select(
        "uri", "stripe", byte_offset(["uri"], "stripe").alias("stripe_start")
    )
    midpoint = (
        F.col("stripe_start")
        + byte_offset(["uri", "stripe"], "row")
        + F.shiftright("size", 1)
    )
    midpoints = sizes.join(stripes, ["uri", "stripe"]).select(
        "uri", "row", midpoint.alias("middle")
    )

    in_range = (F.col("start") <= F.col("middle")) & (F.col("middle") < F.col("stop"))
    lookup = Lookup.of(_create_dataframe(df.sparkSession, blocks))
    assigned = lookup.join_to(midpoints, ["uri"], where=in_range).groupBy(
        "uri", "start", "shard"
    )
    return assigned.agg(F.min("row").alias("first"), F.max("row").alias("last")).drop(
        "start"
    )


def _join_row_ranges(
    df: DataFrame, ranges: DataFrame, aliases: dict[str, str]
) -> DataFrame:
    """Join each row of a file scan to its row range, renaming the added columns by ``aliases``."""
    keys = {
        name: unique_column_name(df, f"range_{name}")
        for name in ("uri", "first", "last", "row")
    }
    uri, row_index = _file_position_columns(df)
    indexed = df.withColumns({keys["uri"]: uri, keys["row"]: row_index})
    in_range = F.col(keys["row"]).between(F.col(keys["first"]), F.col(keys["last"]))
    lookup = Lookup.of(ranges).renamed(keys | aliases)
    return lookup.join_to(indexed, [keys["uri"]], where=in_range).drop(*keys.values())


def _collect_file_stats(df: DataFrame) -> list[tuple[str, int, int]]:
    """Return the URI, row count and size of each non-empty file, sorted by URI."""
    uri, _ = _file_position_columns(df)
    return sorted(
        map(tuple, df.groupBy(uri).agg(F.count("*"), F.sum(row_size())).collect())
    )


def _file_position_columns(df: DataFrame) -> tuple[Column, Column]:
    metadata = df.metadataColumn("_metadata")
    return metadata["file_path"], metadata["row_index"]


def _read_files(spark: SparkSession, files: Sequence[ShardFile]) -> DataFrame:
    return spark.read.parquet(*(unquote(file.uri) for file in files))


def _create_dataframe(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows))
