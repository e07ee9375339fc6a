"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

Documents are randomly assigned to groups of a few megabytes, which is the only time the text is
shuffled. Each group is then tokenised and packed independently. A group fills hundreds of sequences,
so its one half-empty sequence adds little padding. Random assignment also spreads large sources and
runs of long documents evenly across groups.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from curbline.llm.batches import add_library_to_worker_path
from curbline.llm.documents import document_key, text_or_empty
from curbline.llm.tokenizer import ID_BYTES, Tokenizer, pack_ids
from curbline.operators.lookup import Lookup
from curbline.workspace import materialize

_INTEGER_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)

# Per-row memory overhead, which bounds the size of a group even if all its texts are empty.
_ROW_BYTES = 64


class CapacityTree:
    """A tournament tree over bins. Each node stores the maximum free capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it and return the bin index and offset."""
        free_capacity, node = self._room, 1
        if size > free_capacity[node]:
            raise ValueError(f"No bin has room for {size}")
        while node < self._leaves:
            node = 2 * node + (free_capacity[2 * node] < size)
        placement = node - self._leaves, self._capacity - free_capacity[node]
        free_capacity[node] -= size
        while node := node // 2:
            free_capacity[node] = max(
                free_capacity[2 * node], free_capacity[2 * node + 1]
            )
        return placement


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return each item's bin and offset in O(n log n). Equal sizes are placed in input order."""
    # First fit leaves at most one bin half empty, which bounds the number of bins needed.
    tree = CapacityTree(2 * sum(sizes) // capacity + 1, capacity)
    sorted_indices = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    placements = {i: tree.place(sizes[i]) for i in sorted_indices}
    return [placements[i] for i in range(len(sizes))]


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    sequence_length: int = 4096,
    group_bytes: int = 2 * 1024 * 1024,
    seed: int = 0,
) -> DataFrame:
    """Tokenise ``docs``, split them into pieces and assign each piece a position in a sequence.

    ``eos_id`` is appended to every document, so a null or empty text is one token long. Documents
    are split only if they exceed ``sequence_length``. Duplicate rows are packed separately, and a
    null ``doc_id`` is preserved. The result has one row per piece, with these columns:

    - ``doc_id`` and ``doc_tokens``, the token count of the whole document;
    - ``start`` within the document, ``length``, and ``ids`` as little-endian 32-bit integers;
    - ``sequence_id``, unique but not consecutive, and ``offset`` within that sequence.

    If there are no duplicate rows, the result is deterministic for a given input and ``seed``,
    regardless of row order or partitioning.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    eos_bytes = pack_ids([eos_id])

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("lot")
        encoded, pieces = (
            broadcast_tokenizer.value.encode(group["text"].combine_chunks()),
            [],
        )
        for doc_id, ids in zip(group["doc_id"].to_pylist(), encoded.to_pylist()):
            pieces += _split_document(doc_id, ids + eos_bytes, sequence_length)
        placements = first_fit_decreasing(
            [piece["length"] for piece in pieces], sequence_length
        )
        base_sequence_id = key[0].as_py() << 32
        for piece, (bin_index, offset) in zip(pieces, placements):
            piece.update(sequence_id=base_sequence_id + bin_index, offset=offset)
        return pa.Table.from_pylist(pieces, _PIECE_SCHEMA)

    add_library_to_worker_path(docs.sparkSession)
    groups = _assign_random_groups(docs, group_bytes, seed).groupBy("group")
    return groups.applyInArrow(pack_group, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and piece ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded = F.rpad(ids, sequence_length * ID_BYTES, F.lit(pack_ids([pad_id])))
    lengths = F.col("parts.length").alias("lengths")
    return sequences.select("sequence_id", padded.alias("ids"), lengths)


def _split_document(doc_id: int | None, ids: bytes, sequence_length: int) -> list[dict]:
    doc_tokens = len(ids) // ID_BYTES
    return [
        {
            "doc_id": doc_id,
            "doc_tokens": doc_tokens,
            "start": start,
            "length": min(sequence_length, doc_tokens - start),
            "ids": ids[start * ID_BYTES : (start + sequence_length) * ID_BYTES],
        }
        for start in range(0, doc_tokens, sequence_length)
    ]


def _assign_random_groups(docs: DataFrame, group_bytes: int, seed: int) -> DataFrame:
    """Assign each row a ``group`` based on ``lot``, a seeded hash of its document key."""
    hashed_docs = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        F.xxhash64(F.lit(seed), document_key()).alias("lot"),
    )
    key_stats = hashed_docs.groupBy("lot").agg(
        F.count("*").alias("copies"),
        F.sum(F.octet_length("text") + _ROW_BYTES).alias("bytes"),
    )
    key_stats = materialize(key_stats, "packing-lots")
    n_groups = math.ceil((key_stats.agg(F.sum("bytes")).first()[0] or 1) / group_bytes)

    # Duplicate rows share a hash and can skew a group. Salt these hot keys with the input
    # partition ID, which spreads them across groups and is stable across task retries.
    hot_keys = key_stats.where(
        (F.col("copies") > 1) & (F.col("bytes") > group_bytes // 4)
    )
    hashed_docs = hashed_docs.withColumn("partition", F.spark_partition_id())
    hashed_docs = Lookup.of(hot_keys.select("lot", "copies")).join_to(
        hashed_docs, ["lot"], "left"
    )
    salted_hash = F.xxhash64("lot", F.when(F.isnotnull("copies"), F.col("partition")))
    return hashed_docs.select(
        "doc_id", "text", "lot", F.pmod(salted_hash, F.lit(n_groups)).alias("group")
    )
