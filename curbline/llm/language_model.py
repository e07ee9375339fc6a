"""Score texts with a hidden Markov language model trained on the same corpus using Baum-Welch.

Texts are split into words on ASCII whitespace, with A to Z lower-cased and one end token appended.
The states emit *symbols*: the end token and each high-frequency word have their own symbol, and
any other word is emitted as its *shape*, a hash of its first and last bytes. The probability of
such a word given its shape comes from add-one smoothed corpus counts, with one count reserved for
unseen words. Every word in the corpus therefore contributes, while the matrices that are broadcast
to the executors and summed across partitions have a fixed size.

The word counts remain a distributed table. A bounded number of the most frequent words is
broadcast, and only the rarer words are joined to the table, so hot keys are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm.batches import (
    Batches,
    split_batches_by_size,
    to_flat_bytes,
    map_batches,
)
from curbline.llm.documents import text_or_empty
from curbline.llm.hidden_markov import HiddenMarkovModel
from curbline.workspace import materialize

_SYMBOL_TYPE = np.dtype("<u2")
_NUM_SHAPES = 1021
_END_SYMBOL = _NUM_SHAPES

_TEXT_BYTES_PER_BATCH = 4 * 1024 * 1024
_TOKENS_PER_BATCH = 400_000


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    A word gets its own symbol if it is among the ``word_symbols`` most frequent and occurs at least
    ``min_symbol_count`` times. Each of the ``iterations`` reads every training token. To bound
    memory, training splits texts longer than ``segment_tokens`` into segments; scoring never does.
    ``broadcast_words`` has no effect on the scores.
    """

    states: int = 16
    iterations: int = 6
    word_symbols: int = 8192
    min_symbol_count: int = 20
    segment_tokens: int = 2048
    broadcast_words: int = 250_000
    seed: int = 0

    def __post_init__(self):
        if (
            not 0
            <= self.word_symbols
            <= min(self.broadcast_words, 2**16 - _END_SYMBOL - 1)
        ):
            raise ValueError(
                "word_symbols must fit into broadcast_words and into 16 bits"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: materialized word ``counts``, the frequent-word vocabulary and the HMM."""

    counts: DataFrame
    vocabulary: "_Vocabulary"
    chain: HiddenMarkovModel

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on all rows of ``docs``, such as a reference corpus for scoring a web crawl."""
        return _train(_texts(docs, held_out=F.lit(False)), config)[0]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of any document table the same way ``score_texts`` scores held-out rows.

        The result replaces ``held_out`` with per-token ``perplexity``, which is comparable across
        text lengths. Lower values mean the text is more similar to the training corpus.
        """
        scores = _compute_scores(
            _encode(_texts(docs, held_out=F.lit(True)), self.vocabulary), self
        )
        perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        return scores.drop("held_out").withColumn("perplexity", perplexity)


def score_texts(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows of ``docs`` that are not ``held_out``, and score every row.

    Returns ``doc_id``, ``held_out`` (null counts as false), ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, and two log10 probabilities of the whole text: ``base_score``
    under an add-one unigram model, and ``score`` under the hidden Markov model.

    Null or empty text yields only the end token. Duplicate rows are counted and scored separately,
    and ids do not affect scores. With no training rows, all tokens are unknown but scores are
    still finite.
    """
    model, encoded = _train(_texts(docs, held_out), config)
    return _compute_scores(encoded, model)


def _texts(docs: DataFrame, held_out: Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty().alias("text"),
    )


def _train(texts: DataFrame, config: TrainingConfig) -> tuple[LanguageModel, DataFrame]:
    """Train on the texts that are not held out, and return the model and all encoded texts."""
    is_training = ~F.col("held_out")
    counts = materialize(_count_words(texts.filter(is_training)), "word-counts")
    vocabulary = _Vocabulary(counts, texts.filter(is_training).count(), config)
    encoded = _encode(texts, vocabulary)
    hmm = HiddenMarkovModel.perturbed(
        vocabulary.frequencies, config.states, config.seed
    )
    for _ in range(config.iterations):
        hmm = _baum_welch_step(encoded.filter(is_training), hmm, config.segment_tokens)
    return LanguageModel(counts, vocabulary, hmm), encoded


def _compute_scores(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each text by summing its HMM log-likelihood and its frequent- and rare-word terms."""
    counts = model.counts
    vocabulary = model.vocabulary
    rare_stats = encoded.select("row", F.explode("rare_words").alias("word")).join(
        counts, "word"
    )
    rare_stats = rare_stats.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_evidence"),
    )
    rare_log_counts = F.zeroifnull("rare_evidence")
    log_normalizer = F.col("n_tokens") * float(
        np.log10(vocabulary.tokens + vocabulary.types + 1)
    )
    scored = _compute_log_likelihoods(encoded.drop("rare_words"), model.chain).join(
        rare_stats, "row", "left"
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("evidence") + rare_log_counts - log_normalizer).alias("base_score"),
        (F.col("likelihood") + F.col("spelling") + rare_log_counts).alias("score"),
    )


class _Vocabulary:
    """The most frequent words with their counts, and per-shape totals for all other words."""

    def __init__(self, counts: DataFrame, n_texts: int, config: TrainingConfig):
        top_words = (
            counts.orderBy(F.desc("count"), "word")
            .limit(config.broadcast_words)
            .toArrow()
        )
        self._words = top_words["word"].combine_chunks().cast(pa.large_binary())
        self._counts = top_words["count"].to_numpy()
        self._texts = n_texts
        symbol_counts = self._counts[: config.word_symbols]
        symbol_counts = symbol_counts[symbol_counts >= config.min_symbol_count]
        self._symbols = len(symbol_counts)

        n_tokens = np.zeros(_NUM_SHAPES, np.int64)
        n_types = np.zeros(_NUM_SHAPES, np.int64)
        for shape, *totals in (
            counts.groupBy("shape").agg(F.sum("count"), F.count("*")).collect()
        ):
            n_tokens[shape], n_types[shape] = totals
        self.tokens = int(n_tokens.sum()) + n_texts
        self.types = int(n_types.sum()) + (n_texts > 0)

        symbol_shapes = top_words["shape"].to_numpy()[: self._symbols]
        np.subtract.at(n_tokens, symbol_shapes, symbol_counts)
        np.subtract.at(n_types, symbol_shapes, 1)
        self._log_shares = np.log10(n_tokens + n_types + 1)
        self.frequencies = np.concatenate([n_tokens, [n_texts], symbol_counts]) + 1

    def encode(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Encode each text as ``symbols`` and ``rare_words``, with sums over its other tokens.

        ``evidence`` sums log10(count + 1). ``spelling`` is the log10 probability of the words given
        their symbols. Both exclude the log counts of rare words, which are added during scoring.
        """
        words, lengths = _split_words(texts)
        text_idx = np.repeat(np.arange(len(texts)), lengths)
        rank = pc.index_in(words, self._words).fill_null(len(self._words)).to_numpy()
        is_rare = rank == len(self._words)
        uses_shape = rank >= self._symbols
        shape = _hash_word_shapes(words)
        log_counts = np.log10(np.append(self._counts, 0) + 1)[rank]

        symbols = np.full(len(words) + len(texts), _END_SYMBOL, _SYMBOL_TYPE)
        symbols[np.arange(len(words)) + text_idx] = np.where(
            uses_shape, shape, _END_SYMBOL + 1 + rank
        )
        n_rare = np.bincount(text_idx[is_rare], minlength=len(texts))
        rare_offsets = np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32)
        word_log_probs = uses_shape * (log_counts - self._log_shares[shape])
        return {
            "symbols": pa.array(
                map(bytes, np.split(symbols, np.cumsum(lengths + 1)[:-1]))
            ),
            "rare_words": pa.ListArray.from_arrays(
                rare_offsets, words.filter(is_rare).cast("binary")
            ),
            "n_tokens": lengths + 1,
            "known": lengths - n_rare + (self._texts > 0),
            "evidence": np.bincount(text_idx, log_counts, len(texts))
            + np.log10(self._texts + 1),
            "spelling": np.bincount(text_idx, word_log_probs, len(texts)).astype(
                np.float64
            ),
        }


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` and ``shape`` of each distinct ``word``."""

    def count_batch_words(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            words, counts = pc.value_counts(_split_words(batch["text"])[0]).flatten()
            columns = {
                "word": words.cast("binary"),
                "shape": _hash_word_shapes(words),
                "n": counts,
            }
            yield pa.record_batch(columns)

    partial_counts = map_batches(
        texts.select("text"), count_batch_words, "word binary, shape int, n long"
    )
    return partial_counts.groupBy("word", "shape").agg(F.sum("n").alias("count"))


def _encode(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode the texts, assign each a unique ``row`` id, and materialize the result."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            passthrough = {name: batch[name] for name in ("doc_id", "held_out")}
            yield pa.record_batch(
                passthrough | broadcast_vocab.value.encode(batch["text"])
            )

    encoded = map_batches(
        texts,
        encode_batches,
        "doc_id long, held_out boolean, symbols binary, rare_words array<binary>, n_tokens long, "
        "known long, evidence double, spelling double",
    ).withColumn("row", F.monotonically_increasing_id())
    # A batch takes one step per token of its longest text, so sort to batch similar lengths.
    return materialize(encoded.sortWithinPartitions("n_tokens"), "encoded-texts")


def _baum_welch_step(
    encoded: DataFrame, model: HiddenMarkovModel, segment_tokens: int
) -> HiddenMarkovModel:
    """Sum the expected counts within and then across partitions, and re-estimate the model."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)
    state_cols = [f"state_{n}" for n in range(len(model.start))]
    counts_shape = 1 + len(state_cols) + len(model.emission), len(state_cols)

    def sum_expected_counts(batches: Batches) -> Batches:
        counts = np.zeros(counts_shape)
        for batch in split_batches_by_size(
            batches, "symbols", _TOKENS_PER_BATCH * _SYMBOL_TYPE.itemsize
        ):
            for symbols, lengths in _iter_segment_batches(
                *_unpack_sequences(batch), segment_tokens
            ):
                counts += broadcast_model.value.expected_counts(symbols, lengths)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].astype(np.float32).T],
            ["row", *state_cols],
        )

    schema = ", ".join(["row long", *(f"{state} float" for state in state_cols)])
    sums = (
        map_batches(encoded.select("symbols"), sum_expected_counts, schema)
        .groupBy("row")
        .sum(*state_cols)
    )
    rows, *columns = (column.to_numpy() for column in sums.toArrow().columns)
    broadcast_model.destroy()
    counts = np.zeros(counts_shape)
    counts[rows] = np.transpose(columns)
    return HiddenMarkovModel.from_counts(counts)


def _compute_log_likelihoods(encoded: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Replace each row's ``symbols`` with their log10 ``likelihood``."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(
            batches, "symbols", 4 * _TOKENS_PER_BATCH * _SYMBOL_TYPE.itemsize
        ):
            likelihoods = pa.array(
                broadcast_model.value.log10_likelihoods(*_unpack_sequences(batch))
            )
            yield batch.drop_columns(["symbols"]).append_column(
                "likelihood", likelihoods
            )

    passthrough_schema = encoded.drop("symbols").schema.toDDL()
    return map_batches(
        encoded, score_batches, f"{passthrough_schema}, likelihood double"
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts into words, and return one flat word array and the word count per text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    text_idx = pc.list_parent_indices(token_lists).to_numpy()[is_word]
    return words.filter(is_word), np.bincount(text_idx, minlength=len(texts))


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's first two bytes and last byte, as a proxy for language and punctuation."""
    data, offsets = to_flat_bytes(words)
    first, last = offsets[:-1], offsets[1:] - 1
    affix_bytes = data[np.stack([first, np.minimum(first + 1, last), last])]
    return np.array([1 << 16, 1 << 8, 1], np.int32) @ affix_bytes % _NUM_SHAPES


def _unpack_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    packed = batch["symbols"].to_pylist()
    lengths = np.fromiter(map(len, packed), np.int64) // _SYMBOL_TYPE.itemsize
    return np.frombuffer(b"".join(packed), _SYMBOL_TYPE).astype(np.intp), lengths


def _iter_segment_batches(
    symbols: np.ndarray, lengths: np.ndarray, segment_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split sequences into segments of at most ``segment_tokens``, in batches of bounded size."""
    ends = np.cumsum(lengths)
    starts = np.concatenate(
        [np.arange(a, b, segment_tokens) for a, b in zip(ends - lengths, ends)]
    )
    segment_lengths = np.diff(starts, append=len(symbols))
    split_indices = np.flatnonzero(np.diff(starts // (2 * _TOKENS_PER_BATCH))) + 1
    return zip(
        np.split(symbols, starts[split_indices]),
        np.split(segment_lengths, split_indices),
    )
