"""Train a linear classifier with non-negative positive-unlabelled (nnPU) learning.

The unlabelled examples are a mixture with an unknown fraction of positives, the class prior. Their
risk when labelled negative, minus the prior times the same risk on the positives, is an unbiased
estimate of the risk on the true negatives. Overfitting drives this estimate below zero, so training
corrects it back to zero (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The positives are a matrix of any precision, which is never copied in full. The unlabelled examples
are only accessed through aggregations, so they need not fit in memory. The first feature is always
1, and its weight (the intercept) isn't penalised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np

from hemline.llm.arrays import mix64

# An aggregator: maps a function over disjoint blocks covering all examples and sums the results.
SumOver = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]

# Training stops once the predicted decrease in risk falls below this value.
_TOLERANCE = 2e-5
_DAMPING = 1e-7
_BLOCK_ROWS = 500
# Divided by sqrt(n), this bounds the error of either sample's empirical CDF with 99% confidence.
_CONFIDENCE_WIDTH = (np.log(4 / 0.01) / 2) ** 0.5


class Risk(NamedTuple):
    """Mean sigmoid loss of examples labelled negative, with its gradient and a Hessian bound."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def make_local_aggregator(examples: np.ndarray) -> SumOver:
    return lambda statistic: sum(map(statistic, _iter_blocks(examples)))


def compute_negative_risk(examples: SumOver, weights: np.ndarray) -> Risk:
    sums = examples(partial(_risk_sums, weights))
    (count, total_loss), triangle = sums[:2], sums[2:]
    curvature = _triangle_to_symmetric(triangle / count, len(weights))
    return Risk(total_loss / count, curvature[0], curvature)


def estimate_prior(
    positives: np.ndarray, unlabelled: SumOver, penalty: np.ndarray | float
) -> float:
    """Estimate the class prior of the unlabelled data by best-bin estimation (Garg et al., 2021).

    The data is split into two folds, and a linear discriminant (positive vs. unlabelled) fitted on
    each fold scores the other. Above a high enough threshold nearly all examples are positive, so
    the ratio of the unlabelled and positive tail fractions equals the prior. The threshold is
    selected by the ratio's upper confidence bound on the opposite fold, since selecting and
    evaluating on the same examples would bias the estimate downwards.
    """
    positive_grams = np.split(
        make_local_aggregator(positives)(_gram_triangles_by_half), 2
    )
    n_features = positives.shape[1]
    if not all(triangle[0] for triangle in positive_grams):
        return float(len(positives) > 0)
    discriminants = []
    for fold, triangles in enumerate(
        zip(positive_grams, np.split(unlabelled(_gram_triangles_by_half), 2))
    ):
        positive_moments, unlabelled_moments = (
            _triangle_to_symmetric(sums / max(sums[0], 1), n_features)
            for sums in triangles
        )
        scatter = (
            positive_moments
            + unlabelled_moments
            + np.diag(8 * _ridge_penalties(penalty, n_features))
        )
        direction = np.linalg.solve(
            scatter, positive_moments[0] - unlabelled_moments[0]
        )
        holdout_scores = [
            _split_by_hash(block)[1 - fold] @ direction
            for block in _iter_blocks(positives)
        ]
        # Each positive is in the unlabelled set too. The epsilon stops rounding error from putting
        # that copy below its own threshold.
        discriminants.insert(
            0, (direction, np.sort(np.concatenate(holdout_scores)) - 1e-7)
        )

    def count_above_thresholds(block: np.ndarray) -> np.ndarray:
        counts = []
        for fold_rows, (direction, thresholds) in zip(
            _split_by_hash(block), discriminants
        ):
            counts += [
                [len(fold_rows)],
                len(fold_rows)
                - np.searchsorted(np.sort(fold_rows @ direction), thresholds),
            ]
        return np.concatenate(counts)

    ratios, best_quantiles = [], []
    counts = np.split(
        unlabelled(count_above_thresholds), [1 + len(discriminants[0][1])]
    )
    for (_, thresholds), fold_counts in zip(discriminants, counts):
        n_unlabelled = max(fold_counts[0], 1)
        positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
        unlabelled_tail = fold_counts[1:] / n_unlabelled
        error_bound = _CONFIDENCE_WIDTH * (len(thresholds) ** -0.5 + n_unlabelled**-0.5)
        best_quantiles.append(
            np.argmin((unlabelled_tail + error_bound) / positive_tail) / len(thresholds)
        )
        ratios.append(unlabelled_tail / positive_tail)
    estimates = [
        ratio[int(quantile * len(ratio))]
        for ratio, quantile in zip(ratios, best_quantiles[::-1])
    ]
    return min(float(np.mean(estimates)), 1.0)


def fit_nnpu(
    positives: np.ndarray,
    unlabelled: SumOver,
    prior: float,
    penalty: np.ndarray | float,
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the sigmoid loss.

    Each evaluation is a full pass over the unlabelled examples, so Newton's method is used to keep
    the iteration count low. The step size grows after an accepted step and shrinks otherwise.
    """
    ridge = _ridge_penalties(penalty, positives.shape[1])

    def compute_risk_and_step(weights: np.ndarray) -> tuple[float, np.ndarray, float]:
        positive_risk = compute_negative_risk(make_local_aggregator(positives), weights)
        unlabelled_risk = compute_negative_risk(unlabelled, weights)
        neg_risk = unlabelled_risk.value - prior * positive_risk.value
        neg_risk_grad = unlabelled_risk.slope - prior * positive_risk.slope
        # An example's sigmoid losses under the positive and negative labels sum to one.
        risk = (
            prior * (1 - positive_risk.value) + abs(neg_risk) + ridge @ weights**2 / 2
        )
        base_grad = ridge * weights - prior * positive_risk.slope
        curvature = (
            unlabelled_risk.curvature
            + 2 * prior * positive_risk.curvature
            + np.diag(ridge)
        )
        base_step, neg_risk_step = -np.linalg.solve(
            curvature, np.column_stack([base_grad, neg_risk_grad])
        ).T
        # Move the negative-class risk towards zero from either side, without overshooting.
        scale_to_zero = (neg_risk + neg_risk_grad @ base_step) / max(
            -neg_risk_grad @ neg_risk_step, 1e-300
        )
        step = base_step + np.clip(scale_to_zero, -1, 1) * neg_risk_step
        return (
            risk,
            step,
            abs(neg_risk) - abs(neg_risk + neg_risk_grad @ step) - base_grad @ step,
        )

    weights, step_size = np.zeros(len(ridge)), 1.0
    risk, step, predicted_decrease = compute_risk_and_step(weights)
    while step_size * predicted_decrease > _TOLERANCE:
        trial = compute_risk_and_step(weights + step_size * step)
        if trial[0] < risk:
            weights, step_size = weights + step_size * step, step_size * 1.5
            risk, step, predicted_decrease = trial
        else:
            step_size /= 3
    return weights


def _risk_sums(weights: np.ndarray, examples: np.ndarray) -> np.ndarray:
    losses = sigmoid(examples @ weights)
    weighted = examples * np.sqrt(losses * (1 - losses))[:, None]
    return np.concatenate([[len(examples), losses.sum()], _gram_triangle(weighted)])


def _iter_blocks(examples: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the examples in float64 blocks. Empty input yields a single empty block."""
    for start in range(0, max(len(examples), 1), _BLOCK_ROWS):
        yield np.asarray(examples[start : start + _BLOCK_ROWS], float)


def _gram_triangles_by_half(examples: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [_gram_triangle(fold_rows) for fold_rows in _split_by_hash(examples)]
    )


def _split_by_hash(examples: np.ndarray) -> list[np.ndarray]:
    """Split examples into two folds by feature hash, so duplicates are always in the same fold."""
    fold = mix64(np.ascontiguousarray(examples).view(np.uint64).sum(axis=1)) % 2
    return [examples[fold == 0], examples[fold == 1]]


def _gram_triangle(examples: np.ndarray) -> np.ndarray:
    """Return the flattened upper triangle of the Gram matrix ``examples.T @ examples``."""
    return (examples.T @ examples)[np.triu_indices(examples.shape[1])]


def _triangle_to_symmetric(triangle: np.ndarray, size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    upper_indices = np.triu_indices(size)
    matrix[upper_indices] = matrix[upper_indices[::-1]] = triangle
    return matrix


def _ridge_penalties(penalty: np.ndarray | float, n_features: int) -> np.ndarray:
    return np.where(np.arange(n_features) > 0, penalty, 0) + _DAMPING
