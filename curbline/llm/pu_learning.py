"""Logistic regression for positive-unlabelled (PU) learning (Kiryo et al., 2017).

The unlabelled data is a mixture with a known fraction ``prior`` of positives. The negative-class
risk can therefore be estimated as the loss on the unlabelled examples minus ``prior`` times the
loss on the positives. A flexible model overfits by driving this estimate below zero, although the
true risk is never negative. The non-negative estimator clamps it at zero, and training switches to
gradient ascent on the estimate whenever it is negative.
"""

from dataclasses import dataclass

import numpy as np

_STEP_SIZE = 0.1
_MOMENTUM, _SECOND_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * residuals[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class LinearClassifier:
    weights: np.ndarray
    bias: float

    def margins(self, examples: SparseRows) -> np.ndarray:
        return examples.times(self.weights) + self.bias

    def probabilities(self, examples: SparseRows) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.margins(examples)))

    def negative_risk(
        self, positive: SparseRows, unlabelled: SparseRows, prior: float
    ) -> float:
        """Return the prior-corrected estimate of the logistic loss on the negative class."""
        losses = [
            np.logaddexp(0, self.margins(rows)).mean()
            for rows in (unlabelled, positive)
        ]
        return losses[0] - prior * losses[1]


def fit_non_negative_pu(
    positive: SparseRows,
    unlabelled: SparseRows,
    prior: float,
    penalty: float,
    n_steps: int = 400,
) -> LinearClassifier:
    """Minimise the non-negative PU risk with an L1 ``penalty`` using full-batch Adam.

    Features are treated as evidence for the positive class, so weights are constrained to be
    non-negative. The bias is capped so that an example with no features has a predicted
    probability of at most ``prior``.
    """

    def mean_gradient(examples: SparseRows, residuals: np.ndarray) -> np.ndarray:
        return np.append(examples.transposed_times(residuals), residuals.sum()) / len(
            residuals
        )

    prior_logit = np.log(prior / (1 - prior))
    theta = np.append(np.zeros(positive.shape[1]), prior_logit)
    first_moment = np.zeros_like(theta)
    second_moment = np.zeros_like(theta)
    for step in range(1, n_steps + 1):
        model = LinearClassifier(theta[:-1], theta[-1])
        positive_probs = model.probabilities(positive)
        gradient = mean_gradient(unlabelled, model.probabilities(unlabelled))
        gradient -= prior * mean_gradient(positive, positive_probs)
        if model.negative_risk(positive, unlabelled, prior) < 0:
            gradient = -gradient
        else:
            gradient += prior * mean_gradient(positive, positive_probs - 1)
        gradient[:-1] += penalty

        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SECOND_MOMENTUM) * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - _SECOND_MOMENTUM**step)) + 1e-9
        step_size = _STEP_SIZE * (1 - step / (n_steps + 1))
        theta = theta - step_size * first_moment / (1 - _MOMENTUM**step) / gradient_rms
        theta[:-1], theta[-1] = np.maximum(theta[:-1], 0), min(theta[-1], prior_logit)
    return LinearClassifier(theta[:-1], theta[-1])
