"""Resumable cross-validated grid search for linear models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from hingeline.functions.hashing import DEFAULT_FOLDS
from hingeline.learning.linear import Penalty, fit_on_all_cells
from hingeline.learning.packed import PackedPoints
from hingeline.learning.tuning import SearchResult, validate_linear
from hingeline.scoring.linear import LINEAR_MODEL_SCHEMA
from hingeline.sources.commits import CommitLog
from hingeline.sources.tables import create_local_dataframe

FIT_SCHEMA = (
    "reg double, mix double, fold int, n_train long, n_validation long, roc_area double"
)

FitKey = tuple[Penalty, int]


@dataclass(frozen=True)
class ResumableSearch:
    """A grid search that checkpoints each completed fit under ``path`` and runs only pending fits.

    Attributes:
        points: Labelled points with a ``fold`` column. Must be identical across runs on one path.
        width: The number of features.
        family: ``logistic`` or ``svm``.
        grid: The penalties to try. A later run may extend it.
        path: The output directory for the results (one row per fit) and the refitted model.
        fits_per_save: The number of fits batched into shared passes, and therefore the most that
            an interruption can lose.
    """

    points: DataFrame
    width: int
    family: str
    grid: Sequence[Penalty]
    path: str
    folds: int = DEFAULT_FOLDS
    fits_per_save: int = 15

    def run(self, max_fits: int | None = None) -> int:
        """Run the pending fits, or the first ``max_fits`` of them, and return how many remain.

        Once all fits are complete, the best penalty is refitted on all points and the model saved.
        """
        completed = self._stored_fits()
        pending = [
            fit_key
            for fit_key in dict.fromkeys(self._all_fits())
            if fit_key not in completed
        ]
        to_run = pending[:max_fits]
        with PackedPoints(self.points, col("fold")) as packed:
            for batch_idx, batch in enumerate(batched(to_run, self.fits_per_save)):
                offset = len(completed) + batch_idx * self.fits_per_save
                self._log("fits").commit(
                    f"from-{offset}", self._validate(packed, batch)
                )
            if len(to_run) == len(pending):
                self._refit(packed)
        return len(pending) - len(to_run)

    def report(self) -> DataFrame:
        """Return one row per fit of a completed search, with ``cv_roc`` and ``is_best`` added."""
        completed = self._stored_fits()
        result = self._result(completed)
        rows = [
            (
                *completed[penalty, fold],
                result.cv_roc[grid_idx],
                grid_idx == result.best,
            )
            for grid_idx, penalty in enumerate(self.grid)
            for fold in range(self.folds)
        ]
        schema = f"{FIT_SCHEMA}, cv_roc double, is_best boolean"
        return create_local_dataframe(self.points.sparkSession, rows, schema)

    def best_model(self) -> DataFrame:
        """Return the refitted model of a completed search as a linear-model table."""
        return self._log("model").require_latest()

    def _validate(self, packed: PackedPoints, fit_keys: Sequence[FitKey]) -> DataFrame:
        penalties_by_fold = defaultdict(list)
        for penalty, fold in fit_keys:
            penalties_by_fold[fold].append(penalty)
        fold_results = validate_linear(
            packed, self.width, self.family, penalties_by_fold, self.folds
        )
        rows = [
            (penalty.reg, penalty.mix, fold, fit.moments.n, metrics.n, auc)
            for fold, (fit, metrics) in fold_results.items()
            for penalty, auc in zip(penalties_by_fold[fold], metrics.roc_areas)
        ]
        return create_local_dataframe(
            self.points.sparkSession, rows, FIT_SCHEMA
        ).coalesce(1)

    def _refit(self, packed: PackedPoints) -> None:
        completed = self._stored_fits()
        name = f"best-of-{len(completed)}"
        if name in self._log("model"):
            return
        best_penalty = self.grid[self._result(completed).best]
        (model,) = fit_on_all_cells(
            packed.run_pass, self.width, self.family, [best_penalty]
        ).require_models()
        model_df = create_local_dataframe(
            self.points.sparkSession, [model.as_row(name)], LINEAR_MODEL_SCHEMA
        )
        self._log("model").commit(name, model_df)

    def _result(self, completed: dict[FitKey, Row]) -> SearchResult:
        if any(fit_key not in completed for fit_key in self._all_fits()):
            raise RuntimeError(
                f"the search at {self.path} is not finished; run it again"
            )
        fold_aucs = [
            [completed[p, fold].roc_area for p in self.grid]
            for fold in range(self.folds)
        ]
        return SearchResult.of(fold_aucs)

    def _all_fits(self) -> list[FitKey]:
        return [(penalty, fold) for fold in range(self.folds) for penalty in self.grid]

    def _stored_fits(self) -> dict[FitKey, Row]:
        fits_df = self._log("fits").read_all()
        rows = [] if fits_df is None else fits_df.collect()
        return {(Penalty(row.reg, row.mix), row.fold): row for row in rows}

    def _log(self, name: str) -> CommitLog:
        return CommitLog(self.points.sparkSession, f"{self.path}/{self.family}/{name}")
