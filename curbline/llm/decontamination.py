"""Find benchmark passages in training documents, and remove the passages or the documents.

The hashes of the benchmark's word windows are broadcast as a hash set, at about ten bytes each.
Every window of every document is looked up where the document is read. Only the matches leave that
scan, and they are then verified word for word. Everything is written in built-in functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm import arrays
from curbline.llm.documents import (
    join_on_document_key,
    document_key,
    unique_column_name,
    text_or_empty,
)
from curbline.operators.conform import union_all
from curbline.operators.lookup import (
    Lookup,
    get_broadcast_limit,
    estimate_broadcast_bytes,
)
from curbline.workspace import materialize

# Java looks listed characters up in a table, which is several times faster than testing ranges.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"

# Documents are scanned in overlapping stretches, so that no row per word holds a whole text.
_CHUNK_WORDS = 256

# A row of the hash set is a bucket of hashes, which share the row's overhead.
_HASHES_PER_BUCKET = 32
_BYTES_PER_HASH = 10

# First words are folded into this many slots. Words that share a slot cost a lookup, never a hit.
_HEAD_SLOTS = 2**18


@dataclass(frozen=True)
class OverlapRule:
    """A window is ``window_words`` consecutive words of an item, or the whole of a shorter item.

    A word of a document is *hit* if it lies in an occurrence of a window. A document is
    *contaminated* if it has a hit and at least ``min_percent`` of its words are hit.
    """

    window_words: int = 13
    min_percent: int = 5

    def __post_init__(self):
        if self.window_words < 1:
            raise ValueError("A window needs at least one word")

    def contaminated(self, n_hit: Column, n_words: Column) -> Column:
        return (n_hit > 0) & (100 * n_hit >= self.min_percent * n_words)


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """For each row of ``docs``, its overlap with the items (``item_id``, ``text``) of a benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, the hit ``spans`` as word
    positions, and the sorted ``item_ids``, as strings, whose windows occur. A null text has no
    words, in either table. Items that share an id are listed once; an item without an id hits
    words but is not listed.
    """
    sizes = docs.select(
        "doc_id", document_key().alias("doc"), _word_count().alias("n_words")
    )
    spans = arrays.spans_or_empty(F.col("spans"))
    return sizes.join(_find_hits(docs, benchmark, rule), "doc", "left").select(
        "doc_id",
        "n_words",
        arrays.count_covered_positions(spans).alias("n_hit"),
        rule.contaminated(
            arrays.count_covered_positions(spans), F.col("n_words")
        ).alias("contaminated"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged. Those without words all stay."""
    name = unique_column_name(docs, "hits")
    n_hit = arrays.count_covered_positions(arrays.spans_or_empty(F.col(name)["spans"]))
    marked = _with_spans(docs, benchmark, rule, name)
    return marked.filter(~rule.contaminated(n_hit, _word_count())).drop(name)


def remove_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Every row of ``docs``, without its hit words and the separators that follow them.

    Hits are cut however small their share is. The rest of a text keeps its case and punctuation,
    and a null text stays null.
    """
    name = unique_column_name(docs, "hits")
    spans = F.col(name)["spans"]
    lead = F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    words = F.regexp_extract_all("text", F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    remaining = F.concat(lead, F.array_join(arrays.remove_spans(words, spans), ""))
    text = F.when(spans.isNull(), F.col("text")).otherwise(remaining)
    return _with_spans(docs, benchmark, rule, name).withColumn("text", text).drop(name)


def _with_spans(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, name: str
) -> DataFrame:
    """The rows with their hit ``spans`` in the struct ``name``.

    Hits are rare in most corpora. If they fit under the broadcast limit, no text is shuffled.
    Items lose their ids, so a window that many of them share is matched only once.
    """
    items = benchmark.select(F.lit(None).alias("item_id"), "text")
    hits = _find_hits(docs, items, rule).drop("item_ids")
    size = estimate_broadcast_bytes(
        hits.select(F.to_json(F.struct("*")).alias("as_text"))
    )
    fits = size <= get_broadcast_limit(docs.sparkSession)
    return join_on_document_key(
        docs, hits.hint("broadcast" if fits else "shuffle_hash"), name
    )


def _find_hits(docs: DataFrame, benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """The ``spans`` and ``item_ids`` of each ``doc`` with a verified hit."""
    windows = materialize(
        _item_windows(benchmark, rule.window_words), "benchmark-windows"
    )
    matches = _find_hash_matches(docs, windows, rule.window_words)
    occurring = windows.join(matches.select("phrase").distinct(), "phrase", "left_semi")
    found = Lookup.of(occurring.select("phrase", "item_id")).join_to(
        matches, ["phrase"]
    )
    hits = found.groupBy("doc").agg(
        arrays.merge_spans(F.collect_set("span")).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return materialize(hits, "benchmark-hits")


def _item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Each distinct window of each item as a ``phrase``, with ``hash``, ``length`` and ``head``."""

    def windows_of(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        return F.transform(
            starts, lambda start: arrays.slice_array(words, start, width)
        )

    windows = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(arrays.bind(_words(), windows_of)).alias("words"),
    )
    described = windows.filter(F.size("words") > 0).select(
        "item_id",
        _window_hash(F.col("words")).alias("hash"),
        F.size("words").alias("length"),
        _head_slot(F.get("words", 0)).alias("head"),
        F.array_join("words", " ").alias("phrase"),
    )
    return described.distinct()


def _find_hash_matches(docs: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """The ``doc``, ``span`` and ``phrase`` of each run of words with the hash of a window.

    The hashes are counted first. If they exceed the broadcast limit, they are dealt into shares
    that fit, and the documents are scanned once for each share.
    """
    n_hashes = max(windows.select("hash").distinct().count(), 1)
    shares = math.ceil(
        n_hashes * _BYTES_PER_HASH / max(get_broadcast_limit(docs.sparkSession), 1024)
    )
    buckets = math.ceil(n_hashes / shares / _HASHES_PER_BUCKET)
    share = F.pmod(F.xxhash64("hash"), F.lit(shares))
    scans = (
        _scan(docs, windows.filter(share == n), width, buckets) for n in range(shares)
    )
    return union_all(materialize(scan, "benchmark-matches") for scan in scans)


def _scan(docs: DataFrame, windows: DataFrame, width: int, buckets: int) -> DataFrame:
    """The matches with one share of the windows, found without a shuffle of the documents."""

    def stretches_of(words: Column) -> Column:
        def stretch(offset: Column) -> Column:
            part = arrays.slice_array(words, offset, _CHUNK_WORDS + width - 1)
            return F.struct(offset.alias("offset"), part.alias("words"))

        return F.transform(
            F.sequence(F.lit(0), F.size(words), F.lit(_CHUNK_WORDS)), stretch
        )

    keyed = docs.select(document_key().alias("doc"), "text")
    stretches = keyed.select("doc", F.inline(arrays.bind(_words(), stretches_of)))
    starts = stretches.select("*", F.posexplode("words").alias("at", "word"))
    starts = starts.filter(F.col("at") < _CHUNK_WORDS)

    # A word's slot tells which window lengths can start there, for most words none.
    heads = windows.groupBy("head").agg(F.collect_set("length").alias("lengths"))
    starts = starts.join(F.broadcast(heads), _head_slot(F.col("word")) == F.col("head"))
    window = F.slice("words", F.col("at") + 1, F.col("length"))
    runs = starts.withColumn("length", F.explode("lengths"))
    runs = runs.withColumn("hash", _window_hash(window))

    bucket = F.pmod("hash", F.lit(buckets))
    hash_set = windows.groupBy(bucket.alias("bucket")).agg(
        F.collect_set("hash").alias("hashes")
    )
    is_member = (bucket == F.col("bucket")) & F.array_contains("hashes", F.col("hash"))
    is_whole = F.col("at") + F.col("length") <= F.size("words")
    first = F.col("offset") + F.col("at")
    matches = runs.filter(is_whole).join(F.broadcast(hash_set), is_member)
    return matches.select(
        "doc",
        arrays.span(first, first + F.col("length") - 1).alias("span"),
        F.array_join(window, " ").alias("phrase"),
    )


def _window_hash(words: Column) -> Column:
    return F.xxhash64(words)


def _head_slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(_HEAD_SLOTS))


def _words() -> Column:
    return _split_words(
        F.translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    )


def _word_count() -> Column:
    return F.size(_split_words(text_or_empty())).cast("long")


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_SEPARATORS}]"), "")
