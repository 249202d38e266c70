"""Brute-force NumPy reference implementations and small synthetic test inputs."""

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from hingeline.functions.matrices import to_list_array


class Points(NamedTuple):
    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray

    def where(self, mask):
        return Points(self.ids[mask], self.x[mask], self.y[mask])

    def folds(self):
        return np.array([text_hash(f"fold:42:{row_id}") % 5 for row_id in self.ids])

    def frame(self, spark, **extra_columns):
        columns = {
            "row_id": self.ids,
            "x": to_list_array(self.x),
            "y": self.y,
            **extra_columns,
        }
        return spark.createDataFrame(pa.table(columns))


def make_synthetic_points(n_rows, width=4, seed=0):
    """Generate non-contiguous IDs, mixed-scale features (the last is constant) and noisy labels."""
    rng = np.random.default_rng(seed)
    z = rng.normal(size=(n_rows, width))
    y = np.where(1.5 * z[:, 0] - z[:, 1] + rng.logistic(size=n_rows) > 0.7, 1.0, -1.0)
    x = z * np.arange(1, width + 1) + 3
    x[:, -1] = 0.1
    return Points(np.cumsum(rng.integers(1, 90, n_rows)) - 500, x, y)


def read_rows(data_dir, table, require_label=True):
    """Read a table's valid rows, sorted by ``row_id``."""
    rows = pd.read_parquet(f"{data_dir}/{table}.parquet").sort_values("row_id")
    is_finite = np.isfinite(rows.filter(like="f_").astype(float)).all(axis=1)
    return rows[is_finite & rows.crime.isin([1, 0, -1]) if require_label else is_finite]


def read_points(data_dir, table, require_label=True):
    rows = read_rows(data_dir, table, require_label)
    x = rows.filter(like="f_").astype(float).to_numpy()
    return Points(rows.row_id.to_numpy(), x, np.where(rows.crime == 1, 1.0, -1.0))


def text_hash(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:15], 16)


def sq_distances(a, b):
    return np.array([((b - row) ** 2).sum(axis=1) for row in a])


def rbf(sigma):
    return lambda a, b: np.exp(-sq_distances(a, b) / (2 * sigma**2))


KERNELS = {
    "linear": lambda a, b: a @ b.T,
    "polynomial": lambda a, b: (1 + a @ b.T) ** 2,
    "RBF": rbf(1.0),
}


def roc_area(scores, y):
    ranks = pd.Series(scores).rank().to_numpy()
    n_positive = (y > 0).sum()
    n_negative = (y < 0).sum()
    return (ranks[y > 0].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def pr_area(scores, y):
    counts = pd.Series(y > 0).groupby(-scores).agg(["sum", "count"]).cumsum().to_numpy()
    precision = counts[:, 0] / counts[:, 1]
    recall = counts[:, 0] / counts[-1, 0]
    return np.trapezoid(np.append(precision[0], precision), np.append(0, recall))


def deviations(x):
    return np.where(np.ptp(x, axis=0) > 0, x.std(axis=0, ddof=1), 0.0)


def scale_features(x, scales):
    return x / np.where(np.asarray(scales) > 0, scales, np.inf)


def sigmoid(scores):
    return np.exp(-np.logaddexp(0, -scores))


class Linear(NamedTuple):
    scales: np.ndarray
    coefs: np.ndarray
    intercept: float

    def scores(self, x):
        return (scale_features(x, self.scales) * self.coefs).sum(
            axis=1
        ) + self.intercept

    def log_loss(self, points):
        return np.logaddexp(0, -points.y * self.scores(points.x)).mean()

    def hinge_loss(self, points):
        return np.maximum(0, 1 - points.y * self.scores(points.x)).mean()

    def penalty(self, reg, l1_ratio=0.0):
        return reg * (
            l1_ratio * np.abs(self.coefs).sum()
            + (1 - l1_ratio) * np.square(self.coefs).sum() / 2
        )


def fit_logistic(points, reg, l1_ratio):
    """Fit elastic-net logistic regression by running proximal gradient descent to convergence."""
    scales = deviations(points.x)
    z = scale_features(points.x, scales)
    design = np.column_stack([z - z.mean(axis=0), np.ones(len(z))]) * points.y[:, None]
    step_size = 4 * len(z) / np.linalg.norm(design, 2) ** 2
    shrinkage = step_size * reg * np.append(np.ones(len(scales)), 0)
    w, previous_w = np.zeros(design.shape[1]), np.inf
    while np.abs(w - previous_w).max() > 1e-11:
        updated_w = w + step_size * sigmoid(-design @ w) @ design / len(z)
        thresholded_w = np.sign(updated_w) * np.maximum(
            np.abs(updated_w) - shrinkage * l1_ratio, 0
        )
        w, previous_w = thresholded_w / (1 + shrinkage * (1 - l1_ratio)), w
    return Linear(scales, w[:-1], w[-1] - z.mean(axis=0) @ w[:-1])


def fit_svm(points, reg):
    """Solve the linear SVM dual with SMO. Return the model and a lower bound on the objective."""
    scales = deviations(points.x)
    z, y = scale_features(points.x, scales), points.y
    lower = np.minimum(y, 0) / (reg * len(y))
    upper = np.maximum(y, 0) / (reg * len(y))
    duals, w = np.zeros(len(y)), np.zeros(len(scales))
    while True:
        residuals = y - z @ w
        i = np.where(duals < upper - 1e-15, residuals, -np.inf).argmax()
        violations = np.where(duals > lower + 1e-15, residuals[i] - residuals, 0).clip(
            0
        )
        if violations.max() < 1e-5:
            return Linear(scales, w, residuals[i]), reg * (duals @ y - w @ w / 2)
        curvatures = np.square(z - z[i]).sum(axis=1) + 1e-12
        j = (violations**2 / curvatures).argmax()
        delta = min(
            violations[j] / curvatures[j], upper[i] - duals[i], duals[j] - lower[j]
        )
        duals[[i, j]] += delta, -delta
        w += delta * (z[i] - z[j])


def fit_kernel_svm(points, kernel, reg, n_steps, batch_size):
    """Return each row's averaged weight and update count by evaluating the recurrence directly."""
    n_rows = len(points.y)
    b = np.zeros(n_rows)
    weight_sums = np.zeros(n_rows)
    update_counts = np.zeros(n_rows, dtype=int)
    for step in range(1, n_steps + 1):
        a = b / (reg * step)
        weight_sums += a
        batch_indices = np.array(
            [text_hash(f"draw:42:{step}:{slot}") % n_rows for slot in range(batch_size)]
        )
        scores = kernel(points.x[batch_indices], points.x[a != 0]) @ a[a != 0]
        np.add.at(update_counts, batch_indices[points.y[batch_indices] * scores < 1], 1)
        b = update_counts * points.y / batch_size
    return weight_sums / n_steps, update_counts
