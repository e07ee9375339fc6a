"""Score texts for toxicity with a positive-unlabelled (PU) classifier.

Moderation yields confirmed toxic documents, but rarely reliable negative examples. Training
therefore uses the confirmed documents as positives and the corpus as unlabelled data, and corrects
for the fraction of the corpus that is also toxic; see ``pu_learning``.

Features are *terms*: lowercased words and their six-letter prefixes, which act as stems. Document
frequencies over the whole corpus select the terms that are significantly more common in toxic
documents. The corpus is then partitioned into random bags. One classifier per bag is trained on an
executor, against the same positives, and the weights are averaged, so all unlabelled text is used.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.llm.batches import (
    Batches,
    split_batches_by_size,
    map_batches,
    iter_strings,
)
from curbline.llm.documents import document_key, text_or_empty
from curbline.llm.pu_learning import LinearClassifier, SparseRows, fit_non_negative_pu
from curbline.workspace import materialize

_WORD = re.compile(r"\w+")
_STEM_LETTERS = 6

# Keep a term if it is at least twice as frequent in toxic documents as in the corpus, and a G-test
# finds the difference significant at p < 0.001.
_MIN_LIFT = 2
_MIN_G_STATISTIC = 10.83

_MIN_PRIOR = 1e-6
_TEXT_BYTES_PER_BATCH = 4 * 1024 * 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity classifier.

    At most ``max_toxic`` confirmed documents are randomly sampled and broadcast. ``max_terms`` caps
    the vocabulary size, ``bag_size`` is the mean number of unlabelled documents per classifier, and
    ``penalty`` is the L1 regularisation strength.
    """

    max_toxic: int = 20_000
    max_terms: int = 65_536
    bag_size: int = 50_000
    penalty: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier and its vocabulary, which maps each term to a feature index."""

    terms: dict[str, int]
    classifier: LinearClassifier


def fit_toxicity(
    corpus: DataFrame,
    confirmed: DataFrame,
    prior: float,
    fitting: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on ``corpus``, using documents whose ``doc_id`` is in ``confirmed`` as positives.

    ``prior`` is the estimated fraction of the corpus that is toxic, confirmed or not. Null,
    duplicate and unknown ids in ``confirmed`` are ignored. If there are no confirmed documents or
    no discriminative terms, the model scores every text as ``prior``.
    """
    prior = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
    sampling_hash = F.xxhash64(F.lit(fitting.seed), document_key())
    corpus = corpus.select(
        "doc_id", text_or_empty().alias("text"), sampling_hash.alias("lot")
    )
    ids = confirmed.select("doc_id").distinct()
    ids = ids.orderBy(F.xxhash64(F.lit(fitting.seed), "doc_id")).limit(
        fitting.max_toxic
    )
    toxic = materialize(
        corpus.join(F.broadcast(ids), "doc_id", "left_semi"), "toxic-texts"
    )

    n_toxic, n_corpus = toxic.count(), corpus.count()
    terms = (
        _select_discriminative_terms(
            toxic, corpus, n_toxic / n_corpus, fitting.max_terms
        )
        if n_toxic
        else {}
    )
    if not terms:
        return ToxicityModel(
            {}, LinearClassifier(np.zeros(0), np.log(prior / (1 - prior)))
        )
    positives = (
        _build_examples(toxic, terms).orderBy("lot").limit(fitting.max_toxic).toArrow()
    )
    positives_bc = corpus.sparkSession.sparkContext.broadcast(
        _build_feature_matrix(positives, len(terms))
    )

    def fit_bag(bag: pa.Table) -> pa.Table:
        classifier = fit_non_negative_pu(
            positives_bc.value,
            _build_feature_matrix(bag, len(terms)),
            prior,
            fitting.penalty,
        )
        params = np.append(classifier.weights, classifier.bias)
        return pa.table({"position": np.arange(len(params)), "value": params})

    n_bags = math.ceil(n_corpus / fitting.bag_size)
    unlabelled = _build_examples(corpus, terms).withColumn(
        "bag", F.pmod("lot", F.lit(n_bags))
    )
    bag_params = unlabelled.groupBy("bag").applyInArrow(
        fit_bag, "position long, value double"
    )
    *weights, bias = (
        mean
        for _, mean in sorted(bag_params.groupBy("position").avg("value").collect())
    )
    return ToxicityModel(terms, LinearClassifier(np.array(weights), bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of being toxic, for each row of ``docs``.

    Each score depends only on the document's full text. Null or empty text has no terms, so it
    gets the model's minimum score.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            features = _extract_features(iter_strings(batch["text"]), model.terms)
            scores = model.classifier.probabilities(
                _sparse_rows(features, len(model.terms))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(texts, score_batches, "doc_id long, score double")


def _select_discriminative_terms(
    toxic: DataFrame, corpus: DataFrame, toxic_ratio: float, max_terms: int
) -> dict[str, int]:
    """Map the terms most significantly overrepresented in ``toxic`` to feature indices.

    ``toxic_ratio`` is the ratio of toxic rows to corpus rows.
    """
    observed = F.col("seen")
    expected = F.col("documents") * toxic_ratio
    g_statistic = 2 * (observed * F.log(observed / expected) - (observed - expected))
    toxic_counts = _document_frequencies(toxic).withColumnRenamed("documents", "seen")
    joined = toxic_counts.filter(observed > 1).join(
        _document_frequencies(corpus), "term"
    )
    significant = joined.filter(
        (observed >= _MIN_LIFT * expected) & (g_statistic >= _MIN_G_STATISTIC)
    )
    top_terms = (
        significant.orderBy(g_statistic.desc(), "term").limit(max_terms).collect()
    )
    return {row["term"]: index for index, row in enumerate(top_terms)}


def _document_frequencies(texts: DataFrame) -> DataFrame:
    def count_terms(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            counts = Counter()
            for text in iter_strings(batch["text"]):
                words = set(_words(text))
                counts.update(words.union(_stems(words)))
            terms = pa.array(counts, pa.string())
            doc_counts = pa.array(counts.values(), pa.int64())
            yield pa.record_batch({"term": terms, "n": doc_counts})

    partial_counts = map_batches(
        texts.select("text"), count_terms, "term string, n long"
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias("documents"))


def _build_examples(texts: DataFrame, terms: dict[str, int]) -> DataFrame:
    """Return each document's sampling hash (``lot``) and ``features``, deduplicated."""

    def vectorize_batches(batches: Batches) -> Batches:
        for batch in batches:
            features = _extract_features(iter_strings(batch["text"]), terms)
            yield pa.record_batch({"lot": batch["lot"], "features": features})

    schema = "lot long, features array<struct<term:int,value:double>>"
    return map_batches(
        texts.select("lot", "text"), vectorize_batches, schema
    ).distinct()


def _build_feature_matrix(examples: pa.Table, n_features: int) -> SparseRows:
    return _sparse_rows(
        examples.sort_by("lot")["features"].combine_chunks(), n_features
    )


def _extract_features(texts: Iterable[str], terms: dict[str, int]) -> pa.Array:
    """Return length-normalised, sublinear frequencies of the vocabulary terms in each text."""

    def vectorize(text: str) -> list[tuple[int, float]]:
        words = _words(text)
        counts = Counter(filter(terms.__contains__, words + _stems(words)))
        scale = (256 / (len(words) + 50)) ** 0.5
        return [
            (terms[term], (1 + np.log(count)) * scale) for term, count in counts.items()
        ]

    entry_type = pa.struct({"term": pa.int32(), "value": pa.float64()})
    return pa.array([vectorize(text) for text in texts], pa.list_(entry_type))


def _sparse_rows(features: pa.Array, n_features: int) -> SparseRows:
    col_indices, values = (field.to_numpy() for field in features.flatten().flatten())
    row_indices = pc.list_parent_indices(features).to_numpy()
    return SparseRows(row_indices, col_indices, values, (len(features), n_features))


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _stems(words: Iterable[str]) -> list[str]:
    return [word[:_STEM_LETTERS] for word in words if len(word) > _STEM_LETTERS]
