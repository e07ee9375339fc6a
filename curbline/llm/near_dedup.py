"""Cluster near-duplicate documents with MinHash LSH, without materializing all pairs per bucket.

1. Sketch every text and deduplicate identical shingle sets into a single *node*.
2. Split the signatures into bands and keep the buckets that contain multiple nodes.
3. Compare each bucket member with the bucket's minimum node and with one block of other members,
   then compute connected components. This connects a cluster of near-duplicates in linear time.
4. In buckets that still span multiple components, compare all cross-component pairs, so no match
   within a bucket is missed regardless of its size. Documents that only share a passage are pruned
   first, using an exact bound based on how many of their shingles are unique to them.

Comparisons run in tiles, each a pair of size-bounded document blocks. A tile filters pairs by
signature, verifies them on the full shingle sets, and returns only a spanning forest of the matches.

Aggregates are materialized before joins so that Spark can split partitions skewed by hot keys.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm.batches import (
    Batches,
    split_batches_by_size,
    map_batches,
    iter_utf8_bytes,
)
from curbline.llm.components import connected_components
from curbline.llm.documents import (
    document_key,
    doc_id_from_key,
    select_one_row_per_key,
    text_or_empty,
)
from curbline.llm.minhash import SIGNATURE_TYPE, MinHash
from curbline.workspace import materialize

DEFAULT_BLOCK_SHINGLES = 200_000

_TEXT_BYTES_PER_BATCH = 2 * 1024 * 1024

# Per-document overhead added to the shingle count, which caps the rows in a block of short texts.
_ROW_WEIGHT = 1500

# Group member kinds. Probes are compared with every member, and the rest only with other kinds:
# settled members need no edges between them, and distant members cannot match each other.
_PROBE, _SETTLED, _DISTANT = _KINDS = range(3)


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_shingles: int = DEFAULT_BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component, and ``kept`` is
    true if that is the row's own ID. Null or blank texts have no shingles and match nothing. Null
    IDs sort last, so ``component_id`` is null only if every member's ID is null.

    ``block_shingles`` limits memory use per comparison and does not affect the result.
    """
    docs_with_roots = _with_roots(docs, minhash, block_shingles)
    return docs_with_roots.select(
        doc_id_from_key(F.col("doc")).alias("doc_id"),
        "n_shingles",
        doc_id_from_key(F.col("root")).alias("component_id"),
        (F.col("doc.id") == F.col("root.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_shingles: int = DEFAULT_BLOCK_SHINGLES,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum ID in each component unchanged.

    Repeated rows are returned once. Each blank document forms its own component and is kept.
    """
    roots = _with_roots(docs, minhash, block_shingles).filter(
        F.col("doc") == F.col("root")
    )
    return select_one_row_per_key(
        docs, roots.groupBy("doc").agg(F.count("*").alias("copies"))
    )


def _with_roots(docs: DataFrame, minhash: MinHash, block_shingles: int) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles`` and ``root`` (its component's minimum key)."""
    sketches = materialize(_compute_sketches(docs, minhash), "sketches")
    nodes = _deduplicate_shingle_sets(sketches)
    members = _bucket_members(nodes, minhash)
    candidates = _build_candidates(docs, nodes, members)

    def find_edges(groups: DataFrame) -> DataFrame:
        return _compare(
            _replicate_to_tiles(groups, candidates, block_shingles), minhash
        )

    initial_components = connected_components(find_edges(_group_by_leader(members)))
    unresolved = _prune_candidates(
        _group_cross_component_buckets(members, initial_components), candidates, minhash
    )
    components = connected_components(
        initial_components.toDF("a", "b").union(find_edges(unresolved))
    )

    labelled = materialize(
        _assign_components(nodes.select("node", "digest", "doc"), components),
        "components",
    )
    roots = materialize(
        labelled.groupBy("component").agg(F.min("doc").alias("root")), "roots"
    )
    digest_roots = labelled.join(roots, "component").select("digest", "root")
    doc_digests = sketches.select("doc", "n_shingles", "digest")
    blank_docs = doc_digests.filter(F.isnull("digest")).withColumn("root", F.col("doc"))
    return (
        doc_digests.join(digest_roots, "digest").unionByName(blank_docs).drop("digest")
    )


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute ``n_shingles`` per row, plus ``digest`` and ``signature`` for rows with shingles."""

    def sketch_text(text: bytes) -> tuple[int, bytes | None, bytes | None]:
        shingles = minhash.shingles(text)
        if not len(shingles):
            return 0, None, None
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            minhash.signature(shingles),
        )

    def sketch_batches(batches: Batches) -> Batches:
        fields = {
            "n_shingles": pa.int64(),
            "digest": pa.binary(),
            "signature": pa.binary(),
        }
        for batch in batches:
            rows = pa.array(
                list(map(sketch_text, iter_utf8_bytes(batch["text"]))),
                pa.struct(fields),
            )
            yield pa.RecordBatch.from_struct_array(rows).add_column(
                0, "doc", batch["doc"]
            )

    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    key_type = texts.schema["doc"].dataType.simpleString()
    return map_batches(
        texts,
        sketch_batches,
        f"doc {key_type}, n_shingles long, digest binary, signature binary",
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a ``node`` ID and its minimum ``doc`` key."""
    sketches = sketches.filter(F.isnotnull("digest"))
    distinct_sets = sketches.groupBy("digest").agg(
        F.min("doc").alias("doc"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"),
    )
    return materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()),
        "shingle-sets",
    )


def _bucket_members(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's minimum node as ``leader``."""
    band_bytes = minhash.band_rows * SIGNATURE_TYPE.itemsize
    band = F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    entries = nodes.withColumn("band", band).select("node", bucket.alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = materialize(
        buckets.filter(F.col("n") > 1).drop("n"), "shared-buckets"
    )
    return materialize(
        entries.join(shared_buckets.hint("shuffle_hash"), "bucket"), "bucket-members"
    )


def _build_candidates(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the ``signature``, block ``weight`` and one ``text`` of each node sharing a bucket."""
    nodes = nodes.join(members.select("node").distinct().hint("shuffle_hash"), "node")
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    candidates = texts.join(nodes.hint("shuffle_hash"), "doc").dropDuplicates(["node"])
    weight = (F.col("n_shingles") + _ROW_WEIGHT).alias("weight")
    return materialize(
        candidates.select("node", weight, "signature", "text"), "candidate-texts"
    )


def _assign_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Merge buckets with the same leader into one group, with the leader as its only probe."""
    groups = members.select(F.col("leader").alias("group"), "node").distinct()
    kind = F.when(F.col("node") == F.col("group"), _PROBE).otherwise(_SETTLED)
    return groups.withColumns({"component": F.col("node"), "kind": kind})


def _group_cross_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Group buckets that span multiple components by their most frequent component.

    Leaders are excluded because they have already been compared. A cluster that fills a bucket in
    every band becomes a single group, so its members are compared only once.
    """
    non_leaders = members.filter(F.col("node") != F.col("leader")).drop("leader")
    non_leaders = materialize(
        _assign_components(non_leaders, components), "bucket-components"
    )
    component_counts = non_leaders.groupBy("bucket", "component").count()
    buckets = component_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("group"),
        F.count("*").alias("n"),
    )
    unresolved = materialize(
        buckets.filter(F.col("n") > 1).drop("n"), "unsettled-buckets"
    )
    groups = (
        non_leaders.join(unresolved, "bucket")
        .select("group", "node", "component")
        .distinct()
    )
    return materialize(groups, "unsettled-groups")


def _prune_candidates(
    groups: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the members that could still match another component and assign each a ``kind``.

    If a member outside its group's component has n shingles, s of which also occur in another
    component, its similarity to any member of another component is at most s / n. Two members also
    cannot match if s / (2n - s) is below the threshold for both.
    """
    is_external = F.col("component") != F.col("group")
    nodes = groups.groupBy("node", "component").agg(
        F.bool_or(is_external).alias("is_outsider")
    )
    texts = nodes.hint("shuffle_hash").join(candidates.select("node", "text"), "node")
    shingles = materialize(_shingles_by_component(texts, minhash), "held-shingles")
    spans_components = (F.min("component") != F.max("component")).alias("is_shared")
    shared = (
        shingles.groupBy("shingle")
        .agg(spans_components)
        .filter("is_shared")
        .select("shingle")
    )
    shared = materialize(shared, "shared-shingles").hint("shuffle_hash")
    overlaps = (
        shingles.filter(F.isnotnull("node"))
        .join(shared, "shingle")
        .groupBy("node", "n")
        .count()
    )

    def meets_threshold(union_size: Column) -> Column:
        return 100 * F.col("count") >= minhash.min_percent * union_size

    kind = (
        F.when(~is_external, _SETTLED)
        .when(meets_threshold(2 * F.col("n") - F.col("count")), _PROBE)
        .when(meets_threshold(F.col("n")), _DISTANT)
    )
    classified = groups.join(overlaps, "node", "left").select(
        *groups.columns, kind.alias("kind")
    )
    return classified.filter(F.isnotnull("kind"))


def _shingles_by_component(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Explode texts into (``shingle``, ``component``) rows.

    ``node`` and ``n`` are set only where ``is_outsider`` is true. All other shingles are
    deduplicated by component on the map side.
    """
    schema = pa.schema(dict.fromkeys(["shingle", "component", "node", "n"], pa.int64()))

    def explode_shingles(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            shingle_sets = [
                minhash.shingles(text).view(np.int64)
                for text in iter_utf8_bytes(batch["text"])
            ]
            sizes = np.fromiter(map(len, shingle_sets), np.int64)
            masked = (
                pc.if_else(batch["is_outsider"], col, None)
                for col in (batch["node"], sizes)
            )
            row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
            columns = (col.take(row_indices) for col in (batch["component"], *masked))
            exploded = pa.table([np.concatenate(shingle_sets), *columns], schema=schema)
            yield from exploded.group_by(schema.names, use_threads=False).aggregate(
                []
            ).to_batches()

    return map_batches(
        texts, explode_shingles, "shingle long, component long, node long, n long"
    )


def _replicate_to_tiles(
    groups: DataFrame, candidates: DataFrame, block_shingles: int
) -> DataFrame:
    """Replicate each member to every ``tile`` in its ``group`` that includes its block.

    Members of each kind are hash-partitioned into blocks, numbered consecutively by kind within
    the group. There is one tile for each pair of blocks whose members must be compared.
    """
    members = materialize(
        groups.join(candidates.select("node", "weight"), "node"), "groups"
    )
    weight = F.least("weight", F.lit(block_shingles))
    kind_weights = (
        F.sum(F.when(F.col("kind") == kind, weight).otherwise(0)) for kind in _KINDS
    )
    block_counts = (
        F.ceil(kind_weight / block_shingles) for kind_weight in kind_weights
    )
    bounds = F.array(*accumulate(block_counts, initial=F.lit(0))).alias("bounds")
    layouts = materialize(members.groupBy("group").agg(bounds), "group-layouts")

    first_block = F.get("bounds", F.col("kind"))
    n_blocks = F.array_max("bounds")
    n_kind_blocks = F.get("bounds", F.col("kind") + 1) - first_block
    n_skipped = F.when(F.col("kind") == _PROBE, 0).otherwise(n_kind_blocks)
    assigned = members.join(layouts, "group").filter(n_skipped < n_blocks)
    assigned = assigned.withColumn(
        "block", first_block + F.pmod(F.xxhash64("node"), n_kind_blocks)
    )

    # Assign each group's tiles to partitions round-robin, since hashing them would cause skew.
    n_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def get_tile_id(offset: Column) -> Column:
        block_pair = F.col("block"), (first_block + offset) % n_blocks
        return F.least(*block_pair) * n_blocks + F.greatest(*block_pair)

    tiles = F.explode(
        F.transform(F.sequence(n_skipped, n_blocks - 1), get_tile_id)
    ).alias("tile")
    partition_id = F.pmod(F.hash("group") + F.col("tile"), F.lit(n_partitions)).cast(
        "int"
    )
    with_texts = assigned.hint("shuffle_hash").join(candidates.drop("weight"), "node")
    replicated = with_texts.select("group", tiles, "component", "signature", "text")
    return replicated.withColumn("task", partition_id).repartitionById(
        n_partitions, "task"
    )


def _compare(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a spanning forest of each tile's verified matches as component edges (``a``, ``b``)."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        labels = tile["component"].to_numpy()
        texts = list(iter_utf8_bytes(tile["text"]))
        merged = minhash.merge_labels(labels, texts, tile["signature"].to_pylist())
        return pa.table({"a": labels[labels != merged], "b": merged[labels != merged]})

    return tiles.groupBy("task", "group", "tile").applyInArrow(
        compare_tile, "a long, b long"
    )
