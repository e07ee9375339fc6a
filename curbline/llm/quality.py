"""Filter low-quality documents with a rule cascade that short-circuits on the first rejection.

Each rule is first profiled on a sample. The cascade starts with the rule that rejects the most
documents per second, then repeatedly picks the best rule for the remaining documents (the greedy
ordering of Babu et al., 2004). Rule order affects the cost but not which documents are kept.

Words are delimited by ASCII whitespace. Null text is treated as empty.
"""

import copy
import re
import string
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm.batches import (
    Batches,
    map_batches,
    add_library_to_worker_path,
    iter_utf8_bytes,
)
from curbline.llm.documents import text_or_empty

_SYMBOLS = b"#*$%&|<>"
_UPPER_CASE = string.ascii_uppercase.encode()
_LOWER_CASE = string.ascii_lowercase.encode()
_SPACES_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_WORD_WITHOUT_LETTERS = re.compile(rb"\s[^\sA-Za-z\x80-\xff]+(?!\S)")


class TextMetrics:
    """Lazily computed quality metrics for a UTF-8 text."""

    def __init__(self, text: bytes):
        self.text = text
        self.words = text.split()
        self.n_words = len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.text.translate(None, _SPACES_AND_CONTINUATION_BYTES))

    @cached_property
    def n_symbols(self) -> int:
        """The number of characters typical of markup and tables."""
        return self._count(_SYMBOLS)

    @cached_property
    def n_upper_case(self) -> int:
        return self._count(_UPPER_CASE)

    @cached_property
    def n_lower_case(self) -> int:
        return self._count(_LOWER_CASE)

    @cached_property
    def n_letterless_words(self) -> int:
        """The number of words containing only ASCII digits, punctuation and control characters."""
        return len(_WORD_WITHOUT_LETTERS.findall(b" " + self.text))

    @cached_property
    def n_lines(self) -> int:
        """The number of non-blank lines."""
        return len(self._lines)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self._lines) - len(set(self._lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by any occurrence of a repeated word trigram."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        is_repeated = (
            np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
        )
        return int(np.count_nonzero(np.convolve(is_repeated, np.ones(3))))

    @cached_property
    def _lines(self) -> list[bytes]:
        return [line for line in self.text.split(b"\n") if line.strip()]

    def _count(self, characters: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, characters))


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate. It may run first in the cascade, so it must handle any text."""

    name: str
    rejects: Callable[[TextMetrics], bool]


# These rules use no language-specific vocabulary and impose no maximum document length.
STANDARD_RULES = (
    Rule("too_short", lambda m: m.n_words < 50),
    Rule("repeated_phrases", lambda m: 2 * m.n_repeat_words > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule("symbols", lambda m: 4 * m.n_symbols > m.n_words),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("shouting", lambda m: 2 * m.n_upper_case > m.word_chars),
    Rule("few_letters", lambda m: 2 * m.n_letterless_words > m.n_words),
)


@dataclass(frozen=True)
class Outcome:
    """Document count and per-rule runtime for sampled documents rejected by the same rules."""

    rejected: Sequence[bool]
    documents: int
    seconds: Sequence[float]


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_size: int = 2000,
    seed: int = 0,
) -> list[Rule]:
    """Order the rules to minimise cost by profiling about ``sample_size`` random documents.

    Profiling runs on the executors, and only per-outcome totals are collected to the driver. If
    the sample is empty, the original order is preserved.
    """

    def profile_batches(batches: Batches) -> Batches:
        for batch in batches:
            if records := [
                _profile_rules(rules, text) for text in iter_utf8_bytes(batch["text"])
            ]:
                yield pa.RecordBatch.from_pylist(records)

    if len(rules) < 2:
        return list(rules)
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = docs.select(text_or_empty().alias("text")).sample(fraction, seed)
    profiles = map_batches(
        sample, profile_batches, "rejected array<boolean>, seconds array<double>"
    )
    seconds = F.array(*(F.sum(F.col("seconds")[i]) for i in range(len(rules))))
    outcomes = profiles.groupBy("rejected").agg(F.count("*"), seconds).collect()
    return [
        rules[i]
        for i in order_rules_by_efficiency(
            [Outcome(*row) for row in outcomes], len(rules)
        )
    ]


def order_rules_by_efficiency(outcomes: Sequence[Outcome], n_rules: int) -> list[int]:
    """Greedily order rule indices by rejections per second on documents that pass earlier rules."""

    def score_rule(rule_index: int) -> tuple[float, float]:
        rejections = sum(
            outcome.documents for outcome in outcomes if outcome.rejected[rule_index]
        )
        seconds = sum(outcome.seconds[rule_index] for outcome in outcomes)
        return rejections / max(seconds, 1e-9), -seconds

    order: list[int] = []
    while len(order) < n_rules:
        order.append(max((i for i in range(n_rules) if i not in order), key=score_rule))
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[order[-1]]]
    return order


def evaluate_quality(
    docs: DataFrame, cascade: Sequence[Rule], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the requested metrics, ``rejected_by`` and ``kept`` for each row.

    ``rejected_by`` is the name of the first rule in the cascade that rejects the text. Only the
    text is evaluated, so null and duplicate IDs have no effect. The standard rules reject null or
    empty text as too short.
    """
    results = docs.select(
        "doc_id", _evaluate_cascade(docs, cascade, metric_names).alias("verdict")
    )
    return results.select("doc_id", "verdict.*").withColumn(
        "kept", F.isnull("rejected_by")
    )


def drop_rejected(docs: DataFrame, cascade: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, unchanged and without a shuffle."""
    return docs.filter(_evaluate_cascade(docs, cascade, ())["rejected_by"].isNull())


def _evaluate_cascade(
    docs: DataFrame, cascade: Sequence[Rule], metric_names: Sequence[str]
) -> Column:
    result_type = pa.struct(
        [*((name, pa.int64()) for name in metric_names), ("rejected_by", pa.string())]
    )

    def evaluate(metrics: TextMetrics) -> tuple:
        rejected_by = next(
            (rule.name for rule in cascade if rule.rejects(metrics)), None
        )
        return *(getattr(metrics, name) for name in metric_names), rejected_by

    @F.arrow_udf(
        "".join(f"{name} long, " for name in metric_names) + "rejected_by string"
    )
    def run_cascade(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate(TextMetrics(text)) for text in iter_utf8_bytes(texts)],
            result_type,
        )

    add_library_to_worker_path(docs.sparkSession)
    return run_cascade(text_or_empty())


def _profile_rules(rules: Sequence[Rule], text: bytes) -> dict[str, list]:
    """Return each rule's result and runtime, excluding word splitting, which every order needs."""
    base_metrics = TextMetrics(text)
    rejected = []
    seconds = []
    for rule in rules:
        metrics = copy.copy(base_metrics)
        start_time = time.perf_counter()
        rejected.append(bool(rule.rejects(metrics)))
        seconds.append(time.perf_counter() - start_time)
    return {"rejected": rejected, "seconds": seconds}
