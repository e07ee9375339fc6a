"""Shingling, MinHash signatures and in-memory comparison of small batches of documents."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import xxhash

# MinHash values are truncated to 16 bits. Collisions can add candidates but never remove any.
SIGNATURE_TYPE = np.dtype("<u2")

_SHINGLES_PER_STEP = 512
_SHINGLE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is
    at least ``min_percent`` percent. They become a candidate pair if any of ``bands`` bands of
    ``band_rows`` MinHash values is identical. With the defaults, the false negative rate of banding
    is 2 in 100,000 at a similarity of 0.75 and 1 in 10 million at 0.8. The full-signature check
    that follows has a false negative rate of at most ``verification_risk``.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_rows: int = 5
    verification_risk: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        sizes = self.shingle_words, self.bands, self.band_rows, self.min_percent
        if min(sizes) < 1 or self.min_percent > 100:
            raise ValueError(
                "Sizes must be positive, and min_percent between 1 and 100"
            )

    @property
    def size(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_rows

    @cached_property
    def min_agreement(self) -> int:
        """The number of signature positions a pair must agree on, given ``verification_risk``."""
        p = self.min_percent / 100
        binomial_pmf = (
            math.comb(self.size, k) * p**k * (1 - p) ** (self.size - k)
            for k in range(self.size)
        )
        return sum(cdf <= self.verification_risk for cdf in accumulate(binomial_pmf))

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles in a UTF-8 text.

        ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than
        ``shingle_words`` produces a single shingle, and a text with no words produces none.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ hashes >> _HALF) * _SHINGLE_MULTIPLIER
            hashes += word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the signature of a non-empty shingle set using multiply-add-shift hashing."""
        multipliers, addends = self._coefficients
        min_hashes = np.full(self.size, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            hashes = (
                shingles[start : start + _SHINGLES_PER_STEP, None] >> _HALF
            ) * multipliers
            hashes += addends
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return (min_hashes >> _HALF).astype(SIGNATURE_TYPE).tobytes()

    def merge_labels(
        self, labels: np.ndarray, texts: Sequence[bytes], signatures: Sequence[bytes]
    ) -> np.ndarray:
        """Return the minimum label of each document's connected component within a small batch.

        Documents with the same label are already connected and are not compared. Other pairs are
        filtered by signature agreement, then verified by exact Jaccard similarity.
        """
        min_hashes = np.frombuffer(b"".join(signatures), SIGNATURE_TYPE).reshape(
            -1, self.size
        )
        candidates = {}
        for probe in range(len(labels) - 1):
            others = probe + np.flatnonzero(labels[probe:] != labels[probe])
            agreement = np.count_nonzero(
                min_hashes[others] == min_hashes[probe], axis=1
            )
            if len(others := others[agreement >= self.min_agreement]):
                candidates[probe] = others
        if not candidates:
            return labels

        candidate_rows = np.unique(
            np.concatenate([list(candidates), *candidates.values()])
        )
        index = _ShingleSetIndex(
            {row: self.shingles(texts[row]) for row in candidate_rows}
        )
        labels = labels.copy()
        for probe, others in candidates.items():
            matches = index.similar(
                probe, others[labels[others] != labels[probe]], self.min_percent
            )
            if len(matches):
                labels_to_merge = labels[np.append(matches, probe)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    @cached_property
    def _coefficients(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return rng.integers(2**64, size=(2, self.size), dtype=np.uint64)


class _ShingleSetIndex:
    """Shingle sets encoded as dense IDs, so a single lookup intersects one set with many."""

    def __init__(self, shingle_sets: dict[int, np.ndarray]):
        vocab, ids = np.unique(
            np.concatenate(list(shingle_sets.values())), return_inverse=True
        )
        end_offsets = np.cumsum([len(shingles) for shingles in shingle_sets.values()])
        self._sets = dict(zip(shingle_sets, np.split(ids, end_offsets[:-1])))
        self._distinct = len(vocab)

    def similar(
        self, probe: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to ``probe`` meets the threshold."""
        if not len(candidates):
            return candidates
        probe_mask = np.zeros(self._distinct, bool)
        probe_mask[self._sets[probe]] = True
        candidate_sets = [self._sets[candidate] for candidate in candidates.tolist()]
        sizes = np.fromiter(map(len, candidate_sets), np.int64)
        is_shared = probe_mask[np.concatenate(candidate_sets)]
        overlap = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[
            100 * overlap >= min_percent * (sizes + len(self._sets[probe]) - overlap)
        ]
