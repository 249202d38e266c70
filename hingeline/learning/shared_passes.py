"""Fit many small convex models in shared passes over a table.

MLlib fits one model at a time and scans the table once per iteration, so a grid of 25 settings on
5 folds scans it thousands of times. Here one Spark job sums the loss, gradient and Hessian of
every unconverged model, and each model then takes a Newton step. Logistic models converge in about
seven passes, regardless of the number of models. Hessian size is quadratic in the number of
coefficients, so this suits up to a few hundred of them; use MLlib for wider models.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Container, Iterable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from hingeline.learning.packed import Block, PassRunner

# Both losses are ``s * ln(1 + exp((target - margin) / s))`` with smoothing parameter ``s``. The
# log-loss has target 0 and s = 1; the hinge loss has target 1 and is the limit as s tends to 0.
MARGIN_TARGETS = {"logistic": 0.0, "svm": 1.0}

# Each smoothing update halves ``s``. While about this many rows per coefficient lie within ``s`` of
# the margin, the mean loss is already smooth, so ``s`` is divided by 4 instead.
ROWS_FOR_FAST_SMOOTHING_DECAY = 200

# A model has converged when its objective (initially below 1) is about this close to its minimum.
TOLERANCES = {"logistic": 1e-12, "svm": 1e-5}
MAX_PASSES = 200


class ConvergenceError(RuntimeError):
    """Raised when a fit fails to converge, so no coefficients are available."""


@dataclass(frozen=True)
class Regularizer:
    """The penalty ``(w - centre)' ridge (w - centre) / 2 + sum(lasso * |w|)``."""

    ridge: np.ndarray
    lasso: np.ndarray | float = 0.0
    centre: np.ndarray | float = 0.0

    def value(self, coefs: np.ndarray) -> float:
        offset = coefs - self.centre
        return offset @ self.ridge @ offset / 2 + np.sum(self.lasso * np.abs(coefs))


class ProximalNewtonSolver:
    """Minimises one model's mean loss plus a regularizer using proximal Newton steps.

    ``coefs`` is the best iterate so far, ``objective`` its value under the unsmoothed loss and
    ``hessian`` the Hessian of its mean loss. ``trial`` is the point the next pass must evaluate,
    and ``softness`` is the smoothing parameter.
    """

    def __init__(
        self,
        family: str,
        regularizer: Regularizer,
        start: np.ndarray,
        tolerance: float | None = None,
    ) -> None:
        if family not in MARGIN_TARGETS:
            raise ValueError(
                f"unknown family {family!r}; choose one of {list(MARGIN_TARGETS)}"
            )
        self.family = family
        self.regularizer = regularizer
        self.tolerance = tolerance or TOLERANCES[family]
        self.coefs = self.trial = start
        self.objective = math.inf
        self.hessian = np.zeros((len(start), len(start)))
        self.softness = 1.0
        self.finished = False
        self._value_to_beat = math.inf
        self._slope = 0.0

    def advance(self, sums: np.ndarray, n_rows: int) -> None:
        """Choose the next trial point, given the :func:`loss_sums` of all rows at ``trial``."""
        means = sums / n_rows
        smooth_loss, hinge_loss, smoothing_gap = means[:3]
        penalty = self.regularizer.value(self.trial)
        if not smooth_loss + penalty <= self._value_to_beat + 1e-4 * self._slope:
            self._shorten_step(smooth_loss + penalty)
            return
        n_coefs = len(self.trial)
        gradient, gradient_sensitivity, hessian = np.split(
            means[3:], [n_coefs, 2 * n_coefs]
        )
        self.coefs, self.hessian = self.trial, hessian.reshape(n_coefs, n_coefs)
        self.objective = penalty + (hinge_loss if self.family == "svm" else smooth_loss)
        self._value_to_beat = smooth_loss + penalty
        self._plan_step(gradient)
        gap = smoothing_gap if self.family == "svm" else 0.0
        self.finished = gap - self._slope <= self.tolerance
        if -self._slope < gap / 4:
            # The smoothing gap now dominates the predicted decrease, so reduce the smoothing.
            use_fast_decay = (
                n_rows * self.softness >= ROWS_FOR_FAST_SMOOTHING_DECAY * n_coefs
            )
            next_smoothing = self.softness / (4 if use_fast_decay else 2)
            self._plan_step(
                gradient + gradient_sensitivity * (next_smoothing - self.softness)
            )
            self.softness = next_smoothing
            self._value_to_beat = math.inf

    def _plan_step(self, loss_gradient: np.ndarray) -> None:
        regularizer = self.regularizer
        gradient = loss_gradient + regularizer.ridge @ (self.coefs - regularizer.centre)
        hessian = self.hessian + regularizer.ridge + 1e-12 * np.eye(len(gradient))
        lasso = np.broadcast_to(regularizer.lasso, gradient.shape)
        self.trial = _minimize_quadratic(hessian, gradient, lasso, self.coefs)
        l1_delta = lasso @ (np.abs(self.trial) - np.abs(self.coefs))
        self._slope = gradient @ (self.trial - self.coefs) + l1_delta
        if -self._slope > self._value_to_beat:
            # The objective cannot be negative, so a near-singular Hessian made the step overshoot.
            self._scale_step(self._value_to_beat / -self._slope)

    def _shorten_step(self, value: float) -> None:
        interpolated_step = -self._slope / (
            2 * (value - self._value_to_beat - self._slope)
        )
        self._scale_step(
            min(0.5, interpolated_step) if interpolated_step > 0.1 else 0.1
        )
        self.finished = -self._slope <= np.finfo(float).eps

    def _scale_step(self, factor: float) -> None:
        self.trial = self.coefs + factor * (self.trial - self.coefs)
        self._slope *= factor


@dataclass(frozen=True)
class TrainingSet:
    """A set of training rows and the models fitted on them.

    Attributes:
        cells: The ids of the cells (such as folds or groups) to train on.
        rows: The number of rows in those cells.
        design: Builds the design matrix from a block's features.
        descents: One solver per model.
    """

    cells: Container[int]
    rows: int
    design: Callable[[np.ndarray], np.ndarray]
    descents: Sequence[ProximalNewtonSolver]


def minimize(run_pass: PassRunner, training_sets: Sequence[TrainingSet]) -> None:
    """Run shared passes until every solver converges, or raise :class:`ConvergenceError`."""
    for _ in range(MAX_PASSES + 1):
        unconverged = [
            (training_set, solvers)
            for training_set in training_sets
            if (
                solvers := [
                    solver for solver in training_set.descents if not solver.finished
                ]
            )
        ]
        if not unconverged:
            return
        sums = iter(run_pass(_make_summarizer(unconverged), np.add))
        for training_set, solvers in unconverged:
            for solver in solvers:
                solver.advance(next(sums), training_set.rows)
    raise ConvergenceError(f"some models had not converged after {MAX_PASSES} passes")


def loss_sums(
    design: np.ndarray,
    y: np.ndarray,
    trials: np.ndarray,
    targets: np.ndarray,
    smoothing: np.ndarray,
) -> np.ndarray:
    """Sum the losses and their derivatives, returning one row per trial point.

    Each row holds the smoothed loss, hinge loss, smoothing gap, gradient, gradient sensitivity and
    Hessian. The smoothing gap is the hinge problem's duality gap at the smoothed minimiser. The
    gradient sensitivity is the gradient's derivative with respect to the smoothing parameter.
    """
    smoothing = smoothing[:, None]
    residual = targets[:, None] - (trials @ design.T) * y
    distance = np.abs(residual)
    # Clamp the exponent to keep denormal numbers, which are very slow, out of the products below.
    exp_term = np.exp(np.maximum(distance / -smoothing, -60.0))
    tail_prob = exp_term / (1 + exp_term)
    curvature = tail_prob * (1 - tail_prob)
    hinge = np.maximum(residual, 0).sum(axis=1)
    return np.column_stack(
        [
            hinge + np.log1p(exp_term).sum(axis=1) * smoothing[:, 0],
            hinge,
            np.einsum("kn,kn->k", distance, tail_prob),
            (np.abs((residual > 0) - tail_prob) * -y) @ design,
            (curvature * residual * y) @ design / smoothing**2,
            _weighted_grams(design, curvature) / smoothing,
        ]
    )


def _weighted_grams(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the flattened Gram matrix ``design' diag(w) design`` per row ``w`` of ``weights``."""
    n_coefs = design.shape[1]
    grams = np.empty((len(weights), n_coefs, n_coefs))
    if 2 * len(weights) < n_coefs:
        for gram, w in zip(grams, weights):
            # With a lightly smoothed hinge loss, only rows near the margin contribute curvature.
            is_active = w > 1e-6 * w.max()
            rows = (
                is_active if 2 * np.count_nonzero(is_active) < len(w) else slice(None)
            )
            scaled = design[rows] * np.sqrt(w[rows])[:, None]
            np.matmul(scaled.T, scaled, out=gram)
    else:
        # With many models, compute each column product once and reuse it.
        columns = np.ascontiguousarray(design.T)
        for i in range(n_coefs):
            grams[:, i, i:] = grams[:, i:, i] = weights @ (columns[i] * columns[i:]).T
    return grams.reshape(len(weights), -1)


def _make_summarizer(
    unconverged: Sequence[tuple[TrainingSet, Sequence[ProximalNewtonSolver]]],
) -> Callable[[Iterable[Block]], np.ndarray]:
    """Build the task function for one pass. Its closure captures trial points, not the solvers."""
    requests, n_models = [], 0
    for training_set, solvers in unconverged:
        trials = np.array([solver.trial for solver in solvers])
        targets = np.array([MARGIN_TARGETS[solver.family] for solver in solvers])
        smoothing = np.array([solver.softness for solver in solvers])
        model_slice = slice(n_models, n_models := n_models + len(solvers))
        requests.append(
            (
                training_set.cells,
                training_set.design,
                model_slice,
                (trials, targets, smoothing),
            )
        )
    n_coefs = trials.shape[1]

    def summarize(blocks: Iterable[Block]) -> np.ndarray:
        get_requests = cache(
            lambda cell: [rest for cells, *rest in requests if cell in cells]
        )
        sums = np.zeros((n_models, 3 + (2 + n_coefs) * n_coefs))
        for block in blocks:
            for build_design, model_slice, loss_args in get_requests(block.cell):
                sums[model_slice] += loss_sums(
                    build_design(block.x), block.y, *loss_args
                )
        return sums

    return summarize


def _minimize_quadratic(
    hessian: np.ndarray, gradient: np.ndarray, lasso: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimise a quadratic model around ``start`` plus an L1 penalty, producing exact zeros.

    Uses feature-sign search (Lee, Battle, Raina and Ng, 2006): solve over the active set with
    fixed signs, drop a coefficient whose sign flips, and add the one that most violates optimality.
    """
    coefs, signs = start.copy(), np.sign(start)
    for _ in range(100 * len(start)):
        active = (signs != 0) | (lasso == 0)
        current_gradient = gradient + hessian @ (coefs - start) + lasso * signs
        step = np.zeros(len(start))
        step[active] = np.linalg.solve(
            hessian[active][:, active], -current_gradient[active]
        )
        sign_flips = np.flatnonzero((lasso > 0) & ((coefs + step) * signs < 0))
        if len(sign_flips):
            step_sizes = -coefs[sign_flips] / step[sign_flips]
            coefs += step_sizes.min() * step
            coefs[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0.0
            continue
        coefs += step
        current_gradient = gradient + hessian @ (coefs - start)
        violations = np.where(active, 0.0, np.abs(current_gradient) - lasso)
        if violations.max() <= 1e-12:
            return coefs
        signs[violations.argmax()] = -np.sign(current_gradient[violations.argmax()])
    raise ConvergenceError(
        "no set of non-zero coefficients minimises an L1-penalised step"
    )
