"""Deduplicate runs of consecutive lines using winnowing over line hashes.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the smallest hash of every window as a
fingerprint. Here a window is the shortest run starting at a line that meets the removal threshold,
so two copies of such a run are guaranteed to share a fingerprint. All steps use built-in functions:

1. Reduce each text to its line hashes and select the window minima.
2. Join the positions whose fingerprint occurs more than once.
3. Extend each match in both directions into candidate runs, and find each run's first occurrence.
   There is no pairwise join, so even a line in a third of all documents costs one row per document.
4. Merge the later occurrences into spans and remove them from the texts.

Every joined table grows with the corpus, so none is broadcast and the plan is the same at any size.
Aggregates are materialized before joining, which lets Spark split partitions skewed by a hot key.
"""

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
from curbline.workspace import materialize

_WHITE_SPACE = " \t\r\x0b\x0c"
_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class RunThreshold:
    """Minimum size for removing a duplicate run. Reaching either ``lines`` or ``words`` suffices."""

    lines: int = 3
    words: int = 30

    def __post_init__(self):
        if self.lines < 1 or self.words < 1:
            raise ValueError("A run needs at least one line and one word")

    def reached_by(self, run: Column) -> Column:
        n_words = F.aggregate(run, F.lit(0), lambda acc, line: acc + line["words"])
        return (F.size(run) >= self.lines) | (n_words >= self.words)


def remove_repeated_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Remove runs of lines that duplicate an earlier run and meet ``threshold``, keeping all rows.

    An earlier run is in a preceding document or earlier in the same one, so the first occurrence of
    every line is kept. Lines are compared by a 64-bit hash after trimming whitespace. Blank lines
    do not count toward or interrupt a run; those inside a removed run are removed with it.

    ``removed_runs`` lists the zero-based ``first`` and ``last`` line of each removed run in the
    original text, and overwrites any column of that name. Null and empty texts are unchanged.
    Rows with the same id and text are one document and are not deduplicated against each other.
    """
    repeats_col = unique_column_name(docs, "repeats")
    runs = arrays.spans_or_empty(F.col(repeats_col)["runs"])
    return (
        _apply_run_removal(docs, threshold, repeats_col)
        .withColumn("removed_runs", runs)
        .drop(repeats_col)
    )


def drop_repeated_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Deduplicate like ``remove_repeated_runs``, but return only the columns of ``docs``.

    Documents left with no words are dropped. Documents that had no words to begin with are kept.
    """
    repeats_col = unique_column_name(docs, "repeats")
    should_keep = F.col(repeats_col).isNull() | F.col("text").rlike(_WORD)
    return (
        _apply_run_removal(docs, threshold, repeats_col)
        .filter(should_keep)
        .drop(repeats_col)
    )


def _apply_run_removal(
    docs: DataFrame, threshold: RunThreshold, repeats_col: str
) -> DataFrame:
    """Remove duplicate runs from each text and record those ``runs`` in struct ``repeats_col``."""
    runs = F.col(repeats_col)["runs"]
    cleaned_text = F.array_join(arrays.remove_spans(F.split("text", "\n"), runs), "\n")
    docs_with_runs = join_on_document_key(
        docs, _find_repeated_runs(docs, threshold).hint("shuffle_hash"), repeats_col
    )
    return docs_with_runs.withColumn(
        "text", F.when(runs.isNull(), F.col("text")).otherwise(cleaned_text)
    )


def _find_repeated_runs(docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return the duplicate ``runs`` to remove from each ``doc`` that has any."""
    signature = arrays.bind(
        _hashed_lines(),
        lambda lines: F.struct(
            lines.alias("lines"), _winnow(lines, threshold).alias("prints")
        ),
    )
    signatures = docs.select(document_key().alias("doc"), F.inline(F.array(signature)))
    signatures = materialize(signatures.dropDuplicates(["doc"]), "line-hashes")

    matched = signatures.join(_matched_positions(signatures).hint("merge"), "doc")
    candidates = matched.select(
        "doc", F.inline(_extend_matches(F.col("lines"), F.col("matches"), threshold))
    )
    candidates = materialize(candidates, "line-matches")

    position = F.struct("doc", "first")
    earliest = candidates.groupBy("digest").agg(
        F.min(position).alias("origin"), F.count("*").alias("n")
    )
    earliest = materialize(earliest.filter(F.col("n") > 1), "earliest-runs")
    duplicates = candidates.join(earliest.hint("merge"), "digest").filter(
        position != F.col("origin")
    )
    runs = duplicates.groupBy("doc").agg(
        F.collect_list(F.struct("first", "last")).alias("runs")
    )
    return materialize(
        runs.withColumn("runs", arrays.merge_spans(F.col("runs"))), "repeated-runs"
    )


def _hashed_lines() -> Column:
    """Return the ``number``, ``hash`` and word count (``words``) of each non-blank line."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(F.btrim(line, F.lit(_WHITE_SPACE))).alias("hash"),
            F.regexp_count(line, F.lit(_WORD)).alias("words"),
        )

    lines = F.transform(F.split(text_or_empty(), "\n"), build_line_struct)
    return F.filter(lines, lambda line: line["words"] > 0)


def _winnow(lines: Column, threshold: RunThreshold) -> Column:
    """Select fingerprints: the ``hash`` and position (``at``) of each window's leftmost minimum."""

    def window_minimum(_: Column, start: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.lit(threshold.lines))
        valid_lengths = F.filter(
            lengths, lambda n: threshold.reached_by(arrays.slice_array(lines, start, n))
        )
        window = arrays.slice_array(lines, start, F.get(valid_lengths, 0))
        return F.array_min(
            F.transform(
                window,
                lambda line, i: F.struct(
                    line["hash"].alias("hash"), (start + i).alias("at")
                ),
            )
        )

    # Deduplicate the positions: array_distinct takes linear time on integers but not on structs.
    positions = F.array_distinct(
        F.array_compact(F.transform(lines, window_minimum))["at"]
    )
    return F.transform(
        positions,
        lambda pos: F.struct(lines[pos]["hash"].alias("hash"), pos.alias("at")),
    )


def _matched_positions(signatures: DataFrame) -> DataFrame:
    """Return the positions in each ``doc`` of fingerprints that occur more than once overall."""
    fingerprints = signatures.select("doc", F.inline("prints"))
    duplicate_hashes = (
        fingerprints.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    matches = fingerprints.join(
        materialize(duplicate_hashes, "shared-fingerprints").hint("merge"), "hash"
    )
    return matches.groupBy("doc").agg(F.collect_list("at").alias("matches"))


def _extend_matches(lines: Column, matches: Column, threshold: RunThreshold) -> Column:
    """Return ``digest``, ``first`` and ``last`` for runs around a match that meet ``threshold``.

    A match is extended to at most ``threshold.lines`` lines. A longer duplicate contains another
    window and therefore another match, whose extensions overlap these.
    """

    def build_candidate_runs(length: int) -> Column:
        def candidate_starts(pos: Column) -> Column:
            return F.sequence(F.greatest(pos - length + 1, F.lit(0)), pos)

        starts = F.array_distinct(F.flatten(F.transform(matches, candidate_starts)))
        starts = F.filter(starts, lambda start: start + length <= F.size(lines))
        return F.transform(
            starts, lambda start: arrays.slice_array(lines, start, length)
        )

    def build_run_struct(run: Column) -> Column:
        return F.struct(
            F.xxhash64(run["hash"]).alias("digest"),
            F.array_min(run["number"]).alias("first"),
            F.array_max(run["number"]).alias("last"),
        )

    runs = F.concat(
        *(build_candidate_runs(length) for length in range(1, threshold.lines + 1))
    )
    return F.transform(F.filter(runs, threshold.reached_by), build_run_struct)
