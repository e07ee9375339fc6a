"""Count tokens using a cache, so that no text is encoded twice within or across runs.

The cache is a directory with one append-only Parquet table per tokenizer version, which maps the
SHA-256 of a normalised text to its token count. Each run joins to that table on the digest rather
than the text, and rereads the texts only to encode one copy of each cache miss.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from curbline.llm.batches import Batches, split_batches_by_size, map_batches
from curbline.llm.documents import (
    document_key,
    doc_id_from_key,
    select_one_row_per_key,
    text_or_empty,
)
from curbline.llm.tokenizer import ID_BYTES, Tokenizer
from curbline.sources.filesystem import join_path
from curbline.sources.tables import read_table_or_empty
from curbline.workspace import materialize

_CACHE_SCHEMA = StructType().add("digest", BinaryType()).add("n_tokens", LongType())
_TEXT_BYTES_PER_BATCH = 2 * 1024 * 1024


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` for each row of ``docs``.

    Counts are computed on the normalised text. Null text is always treated as empty, which has no
    tokens; ``normalise`` can add the preprocessing used in training, such as unifying line endings.
    ``cached`` is true if an earlier run stored the count. Ids are not part of the cache key.

    An interrupted run leaves the cache valid and is safe to retry. Cache entries are deduplicated
    on read.
    """
    spark = docs.sparkSession
    cache_path = join_path(cache_dir, f"tokenizer={tokenizer.version}")
    content = normalise(text_or_empty()) if normalise else text_or_empty()
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    n_bytes = F.octet_length(content).cast("long").alias("n_bytes")
    digests = materialize(
        docs.select(document_key().alias("doc"), digest, n_bytes), "text-digests"
    )

    cache_results = _lookup_cached_counts(
        digests, read_table_or_empty(spark, cache_path, _CACHE_SCHEMA)
    )
    counts = cache_results.filter(F.isnotnull("n_tokens")).select(
        "digest", "n_tokens", F.lit(True).alias("cached")
    )
    misses = cache_results.filter(F.isnull("n_tokens"))
    if not misses.isEmpty():
        texts = select_one_row_per_key(docs, misses).select(
            digest, content.alias("content")
        )
        new_counts = materialize(_encode(texts, tokenizer), "token-counts")
        new_counts.write.parquet(cache_path, mode="append")
        counts = counts.union(new_counts.withColumn("cached", F.lit(False)))
    return digests.join(counts, "digest").select(
        doc_id_from_key(F.col("doc")).alias("doc_id"), "n_bytes", "n_tokens", "cached"
    )


def _lookup_cached_counts(digests: DataFrame, cache: DataFrame) -> DataFrame:
    """Return each distinct ``digest`` with its cached ``n_tokens``, if any, and one ``doc``."""
    documents = digests.groupBy("digest", "doc").agg(F.count("*").alias("copies"))
    deduplicated = documents.groupBy("digest").agg(
        F.min(F.struct("doc", "copies")).alias("example")
    )
    cached = cache.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    joined = deduplicated.join(cached, "digest", "left").select(
        "digest", "n_tokens", "example.*"
    )
    return materialize(joined, "distinct-texts")


def _encode(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    tokenizer_bc = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "content", _TEXT_BYTES_PER_BATCH):
            counts = pc.divide(
                pc.binary_length(tokenizer_bc.value.encode(batch["content"])), ID_BYTES
            )
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

    return map_batches(texts, count_batch_tokens, _CACHE_SCHEMA.toDDL())
