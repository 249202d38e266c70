"""Online logistic regression that trains on each micro-batch once.

The loss of earlier batches is approximated by a quadratic, whose cumulative Hessian is the
precision of the coefficients. Each update minimises the new batch's log-loss plus that quadratic.
This is renewable estimation (Luo and Song, 2020), which converges to the full-dataset fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from hingeline.learning.linear import ALL_CELLS, LinearModel, Moments, compute_moments
from hingeline.learning.packed import PackedPoints
from hingeline.learning.shared_passes import (
    ProximalNewtonSolver,
    Regularizer,
    TrainingSet,
    minimize,
)
from hingeline.operators.features import get_feature_columns, to_labeled_points
from hingeline.scoring.linear import LINEAR_MODEL_SCHEMA, score_linear, unscale_weights
from hingeline.sources.commits import CommitLog
from hingeline.sources.tables import create_local_dataframe
from hingeline.streaming.batches import start_foreach_batch

STATE_SCHEMA = (
    f"{LINEAR_MODEL_SCHEMA}, n_train long, n_positive long, "
    "means array<double>, precision array<double>, pull array<double>"
)

# Far below the sampling error of any batch.
OBJECTIVE_TOLERANCE = 1e-8


def start_logistic_updates(
    observations: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Update and commit the scaler and model using the valid rows of each micro-batch."""
    n_features = len(get_feature_columns(observations))
    commit_log = CommitLog(observations.sparkSession, f"{path}/models")

    def train_on_batch(batch: DataFrame, commit_name: str) -> None:
        with PackedPoints(batch) as packed:
            (moments,) = compute_moments(packed.run_pass, n_features, [ALL_CELLS])
            if not moments.n:
                return
            prev_state = _QuadraticLossState.read(commit_log.read_latest(), n_features)
            state_row = prev_state.in_units(prev_state.units.pooled(moments)).updated(
                packed, moments.n
            )
        commit_log.commit(
            commit_name,
            create_local_dataframe(commit_log.spark, [state_row], STATE_SCHEMA),
        )

    return start_foreach_batch(
        to_labeled_points(observations, keep=()),
        path,
        commit_log,
        train_on_batch,
        interval,
    )


def read_logistic_model(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest model as a one-row linear model table with training row count ``n_train``."""
    state = CommitLog(spark, f"{path}/models").require_latest()
    return state.drop("n_positive", "means", "precision", "pull")


def score_with_current_model(points: DataFrame, path: str) -> DataFrame:
    """Replace ``x`` with the latest model's ``score``, ``probability`` and ``n_train``."""
    model = read_logistic_model(points.sparkSession, path)
    model_row = model.first()
    scored = score_linear(points, model, len(model_row.coefs)).drop(
        "model", "family", "prediction"
    )
    return scored.withColumn("n_train", lit(model_row.n_train).cast("long"))


@dataclass(frozen=True)
class _QuadraticLossState:
    """The cumulative loss of earlier batches, approximated as ``w' precision w / 2 - pull' w``.

    ``w`` applies to features standardised by ``units``, and its last element is the intercept.
    """

    units: Moments
    precision: np.ndarray
    pull: np.ndarray

    @classmethod
    def read(
        cls, saved_state: DataFrame | None, n_features: int
    ) -> _QuadraticLossState:
        n_params = n_features + 1
        if saved_state is None:
            empty_moments = Moments(0, 0, np.zeros(n_features), np.zeros(n_features))
            return cls(
                empty_moments, np.zeros((n_params, n_params)), np.zeros(n_params)
            )
        row = saved_state.first()
        moments = Moments(
            row.n_train, row.n_positive, np.array(row.means), np.array(row.scales)
        )
        return cls(
            moments, np.reshape(row.precision, (n_params, n_params)), np.array(row.pull)
        )

    def in_units(self, moments: Moments) -> _QuadraticLossState:
        """Return the equivalent loss for coefficients on features standardised by ``moments``."""
        new_to_old = np.diag(
            np.append(unscale_weights(self.units.scales, moments.scales), 1.0)
        )
        new_to_old[-1, :-1] = unscale_weights(
            self.units.means - moments.means, moments.scales
        )
        return _QuadraticLossState(
            moments,
            new_to_old.T @ self.precision @ new_to_old,
            new_to_old.T @ self.pull,
        )

    def updated(self, batch: PackedPoints, n_rows: int) -> tuple:
        """Train on a batch of ``n_rows`` rows and return the new ``STATE_SCHEMA`` row."""
        # A weak prior, equivalent to a few rows, keeps the fit finite even on separable data.
        prior = np.eye(len(self.pull))
        initial_coefs = np.linalg.solve(self.precision + prior, self.pull)
        regularizer = Regularizer(
            (self.precision + prior) / n_rows, centre=initial_coefs
        )
        solver = ProximalNewtonSolver(
            "logistic", regularizer, initial_coefs, OBJECTIVE_TOLERANCE
        )
        minimize(
            batch.run_pass,
            [TrainingSet(ALL_CELLS, n_rows, self.units.design, [solver])],
        )
        precision = self.precision + n_rows * solver.hessian
        return (
            *LinearModel.of(solver, self.units).as_row("streamed"),
            self.units.n,
            self.units.n_positive,
            self.units.means.tolist(),
            precision.ravel().tolist(),
            ((precision + prior) @ solver.coefs).tolist(),
        )
