"""A hidden Markov model over integer symbols, with the scaled recursions of Rabiner (1989).

Sequences are processed in batches, with one matrix product per time step. A batch is passed as one
flat array of ``symbols`` and the sequence ``lengths``, each at least 1.
"""

from dataclasses import dataclass

import numpy as np

# Additive smoothing for expected counts, so that no sequence has zero probability.
_PSEUDO_COUNT = 1e-3
# Weight for interpolating each state's emissions with the distribution pooled over all states.
_BACK_OFF = 0.02


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM with ``start[i]``, ``transition[i, j]`` (state i to j) and ``emission[symbol, i]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def perturbed(
        cls, frequencies: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize with strong self-transitions and perturbed ``frequencies`` as emissions."""
        rng = np.random.default_rng(seed)
        emission = frequencies[:, None] * rng.gamma(
            0.5, size=(len(frequencies), n_states)
        )
        transition = rng.gamma(1.0, size=(n_states, n_states)) + 10 * n_states * np.eye(
            n_states
        )
        return cls.from_counts(np.vstack([np.ones(n_states), transition, emission]))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """M-step: estimate a smoothed model from the output of ``expected_counts``."""
        n_states = counts.shape[1]
        start, transition, emission = np.split(
            counts + _PSEUDO_COUNT, [1, 1 + n_states]
        )
        pooled = emission.sum(axis=1, keepdims=True) + 1
        return cls(
            start[0] / start.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            (1 - _BACK_OFF) * emission / emission.sum(axis=0)
            + _BACK_OFF * pooled / pooled.sum(),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 probability of each sequence, summed over all state paths.

        The forward probabilities are scaled to sum to 1 at each time step, and the likelihood is
        the product of the scales. They are kept only for the current step, regardless of length.
        """
        layout = _TimeMajorLayout(lengths)
        symbols, scales = symbols[layout.source], np.empty(len(symbols))
        prior = np.tile(self.start, (len(lengths), 1))
        ones = np.ones(len(self.start))
        for step in layout.steps:
            forward = prior[: step.stop - step.start] * self.emission.take(
                symbols[step], axis=0
            )
            scales[step] = forward @ ones
            prior = forward @ self.transition / scales[step, None]
        return np.bincount(layout.sequence, np.log10(scales), len(lengths))

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """E-step: return a row of start counts, then one per source state, then one per symbol.

        Counts are additive across sequences. Single precision is sufficient and twice as fast.
        """
        layout = _TimeMajorLayout(lengths)
        symbols, transition = symbols[layout.source], self.transition.astype(np.float32)
        ones = np.ones(len(self.start), np.float32)

        # ``weighted`` starts as the emission probabilities. The forward pass divides them by the
        # scales, and the backward pass multiplies them by the backward probabilities.
        weighted = self.emission.astype(np.float32).take(symbols, axis=0)
        posterior = np.empty_like(weighted)
        prior = np.tile(self.start.astype(np.float32), (len(lengths), 1))
        for step in layout.steps:
            prior = prior[: step.stop - step.start]
            step_emission = weighted[step]
            step_emission /= ((prior * step_emission) @ ones)[:, None]
            prior = np.multiply(prior, step_emission, out=posterior[step]) @ transition

        transition_weights = np.zeros_like(self.transition)
        for step, prev_step in zip(layout.steps[:0:-1], layout.steps[-2::-1]):
            continuing = slice(
                prev_step.start, prev_step.start + step.stop - step.start
            )
            transition_weights += posterior[continuing].T @ weighted[step]
            backward = weighted[step] @ transition.T
            weighted[continuing] *= backward
            posterior[continuing] *= backward

        emission_counts = [
            np.bincount(symbols, probs, len(self.emission)) for probs in posterior.T
        ]
        start_counts = posterior[layout.steps[0]].sum(axis=0, dtype=np.float64)
        return np.vstack(
            [
                start_counts,
                transition_weights * self.transition,
                np.transpose(emission_counts),
            ]
        )


class _TimeMajorLayout:
    """Token layout ordered by time step, then by descending sequence length.

    ``steps[t]`` is the slice for time step t. Its sequences are a prefix of the previous step's.
    ``sequence`` and ``source`` give each token's sequence and its index in the flat input.
    """

    def __init__(self, lengths: np.ndarray):
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        stops = np.cumsum(n_active)
        self.steps = list(map(slice, (stops - n_active).tolist(), stops.tolist()))
        rank = np.arange(stops[-1]) - np.repeat(stops - n_active, n_active)
        self.sequence = np.argsort(-lengths, kind="stable")[rank]
        position = np.repeat(np.arange(len(n_active)), n_active)
        self.source = (np.cumsum(lengths) - lengths)[self.sequence] + position
