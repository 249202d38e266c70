"""Logistic regressions and linear SVMs for many training sets and penalties at once.

A model minimises ``mean loss + reg * (mix * sum|w| + (1 - mix) * sum(w^2) / 2)`` on features
divided by their training standard deviation, with an unpenalised intercept. This is the same
objective as MLlib's ``StandardScaler`` followed by ``LogisticRegression`` or ``LinearSVC``.
"""

from __future__ import annotations

import math
from collections.abc import Container, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hingeline.learning.packed import Block, PackedPoints, PassRunner
from hingeline.learning.shared_passes import (
    ProximalNewtonSolver,
    Regularizer,
    TrainingSet,
    minimize,
)
from hingeline.scoring.linear import compute_score_matrix, unscale_weights

ALL_CELLS = range(-(2**63), 2**63)


@dataclass(frozen=True)
class Penalty:
    """An elastic-net penalty with regularisation strength ``reg`` and L1 ratio ``mix``."""

    reg: float
    mix: float = 0.0

    def __post_init__(self) -> None:
        if not (self.reg >= 0 and 0 <= self.mix <= 1):
            raise ValueError(
                f"reg must not be negative and mix must lie in 0 to 1, got {self}"
            )

    def regularizer(self, n_features: int) -> Regularizer:
        """Build the penalty terms for ``n_features`` weights followed by an unpenalised intercept."""
        strengths = np.append(np.full(n_features, self.reg), 0.0)
        return Regularizer(np.diag(strengths * (1 - self.mix)), strengths * self.mix)


class Moments(NamedTuple):
    """A training set's row counts, feature means and sample standard deviations."""

    n: int
    n_positive: int
    means: np.ndarray
    scales: np.ndarray

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_positive < self.n

    def pooled(self, other: Moments) -> Moments:
        """Return the combined moments of this set and ``other``."""

        def to_summary(moments: Moments) -> np.ndarray:
            m2 = moments.scales**2 * max(moments.n - 1, 0)
            return np.array(
                np.broadcast_arrays(moments.n, moments.n_positive, moments.means, m2)
            )

        return _moments_from_summary(
            _merge_moments(to_summary(self), to_summary(other))
        )

    def design(self, x: np.ndarray) -> np.ndarray:
        """Build the design matrix: standardised features and a column of ones.

        Centring only shifts the intercept.
        """
        inverse_scales = unscale_weights(np.ones(len(self.scales)), self.scales)
        return np.vstack([((x - self.means) * inverse_scales).T, np.ones(len(x))]).T


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: ``score = intercept + sum(coefs * x / scales)``, skipping zero scales."""

    family: str
    scales: list[float]
    coefs: list[float]
    intercept: float
    objective: float | None = None

    @classmethod
    def of(cls, solver: ProximalNewtonSolver, moments: Moments) -> LinearModel:
        """Build a model from a solver run on ``moments.design``, undoing the centring."""
        *coefs, centred_intercept = solver.coefs.tolist()
        shift = float(unscale_weights(coefs, moments.scales) @ moments.means)
        scales = moments.scales.tolist()
        return cls(
            solver.family, scales, coefs, centred_intercept - shift, solver.objective
        )

    def as_row(self, name: str) -> tuple:
        """Return the model as a row of a linear-model table."""
        return name, self.family, self.intercept, self.scales, self.coefs


class FitRequest(NamedTuple):
    """The cell ids that make up a training set, and the penalties to fit on it."""

    cells: Container[int]
    penalties: Sequence[Penalty]


class FitResult(NamedTuple):
    """A training set's moments and one model per penalty; no models if a class is missing."""

    moments: Moments
    models: list[LinearModel]

    def require_models(self) -> list[LinearModel]:
        """Return the models, or raise ``ValueError`` if the training set was missing a class."""
        if not self.moments.has_both_classes:
            n = self.moments.n
            n_positive = self.moments.n_positive
            raise ValueError(
                f"training needs both classes, got {n_positive} positives in {n} rows"
            )
        return self.models


def fit_requests(
    run_pass: PassRunner,
    n_features: int,
    family: str,
    requests: Mapping[Hashable, FitRequest],
) -> dict[Hashable, FitResult]:
    """Standardise and fit each request on its own rows only, sharing passes over the data."""
    all_moments = compute_moments(
        run_pass, n_features, [request.cells for request in requests.values()]
    )
    training_sets = []
    for request, moments in zip(requests.values(), all_moments):
        solvers = []
        if moments.has_both_classes:
            log_odds = math.log(moments.n_positive / (moments.n - moments.n_positive))
            initial_coefs = np.append(np.zeros(n_features), log_odds)
            solvers = [
                ProximalNewtonSolver(family, p.regularizer(n_features), initial_coefs)
                for p in request.penalties
            ]
        training_sets.append(
            TrainingSet(request.cells, moments.n, moments.design, solvers)
        )
    minimize(run_pass, training_sets)
    return {
        name: FitResult(
            moments,
            [LinearModel.of(solver, moments) for solver in training_set.descents],
        )
        for name, moments, training_set in zip(requests, all_moments, training_sets)
    }


def fit_linear(
    points_df: DataFrame, n_features: int, family: str, penalties: Sequence[Penalty]
) -> FitResult:
    """Fit one ``logistic`` or ``svm`` model per penalty on all rows of ``points_df``."""
    with PackedPoints(points_df) as packed:
        return fit_on_all_cells(packed.run_pass, n_features, family, penalties)


def fit_on_all_cells(
    run_pass: PassRunner, n_features: int, family: str, penalties: Sequence[Penalty]
) -> FitResult:
    """Run :func:`fit_requests` on a single training set containing every cell."""
    return fit_requests(
        run_pass, n_features, family, {"all": FitRequest(ALL_CELLS, penalties)}
    )["all"]


def score_models(models: Sequence[LinearModel], x: np.ndarray) -> np.ndarray:
    """Return a score matrix with one column per model."""
    weights = np.array([unscale_weights(model.coefs, model.scales) for model in models])
    return compute_score_matrix(
        x, weights, np.array([model.intercept for model in models])
    )


def compute_moments(
    run_pass: PassRunner, n_features: int, cell_sets: Sequence[Container[int]]
) -> list[Moments]:
    """Compute the moments of each set of cells in a single pass."""

    # A summary holds four rows per set: count, positives, means and summed squared deviations (M2).
    def summarize(blocks: Iterable[Block]) -> np.ndarray:
        get_set_indices = cache(
            lambda cell: [i for i, cells in enumerate(cell_sets) if cell in cells]
        )
        summary = np.zeros((4, len(cell_sets), n_features))
        for cell, x, y in blocks:
            # Shift by the first row so that a constant feature has deviations of exactly zero.
            means = x[0] + (x - x[0]).mean(axis=0)
            block_summary = np.broadcast_arrays(
                len(y), (y > 0).sum(), means, ((x - means) ** 2).sum(axis=0)
            )
            set_indices = get_set_indices(cell)
            summary[:, set_indices] = _merge_moments(
                summary[:, set_indices], np.array(block_summary)[:, None]
            )
        return summary

    return [
        _moments_from_summary(summary)
        for summary in run_pass(summarize, _merge_moments).swapaxes(0, 1)
    ]


def _moments_from_summary(summary: np.ndarray) -> Moments:
    n, n_positive, means, m2 = summary
    return Moments(int(n[0]), int(n_positive[0]), means, np.sqrt(m2 / max(n[0] - 1, 1)))


def _merge_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge two moment summaries using the pairwise update of Chan, Golub and LeVeque (1979)."""
    (n_a, n_positive_a, mean_a, m2_a), (n_b, n_positive_b, mean_b, m2_b) = a, b
    shift = (mean_b - mean_a) * (n_b / np.maximum(n_a + n_b, 1))
    m2 = m2_a + m2_b + n_a * shift * (mean_b - mean_a)
    return np.array([n_a + n_b, n_positive_a + n_positive_b, mean_a + shift, m2])
