"""Online kernel SVM training with a fixed prototype budget.

Each micro-batch is processed in three steps:

1. Sample new prototypes from the rows that violate the current margin.
2. Update all weights with an implicit Pegasos step, minimising the batch's soft-margin objective
   plus a proximal term around the previous model that grows with the rows seen so far. This uses
   every row in the batch and, unlike an explicit step, is stable for any batch size.
3. While over budget, remove the prototype with the least impact on the model by projecting it
   onto the others (Wang, Crammer and Vucetic, JMLR 13, 2012).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from hingeline.functions.kernels import AnyKernel, regularized_gram_matrix
from hingeline.functions.matrices import to_matrix
from hingeline.learning.basis_svm import MACHINE, prototype_table, solve_weights
from hingeline.learning.kernel_svm import SvmRun
from hingeline.operators.features import ID, to_labeled_points
from hingeline.operators.metrics import filter_margin_violations
from hingeline.operators.sampling import collect_sample
from hingeline.scoring.kernel_machines import KernelMachines
from hingeline.sources.commits import CommitLog
from hingeline.sources.workspace import cached
from hingeline.streaming.batches import start_foreach_batch

BUDGET = 128


def start_kernel_svm_updates(
    observations: DataFrame,
    run: SvmRun,
    path: str,
    budget: int = BUDGET,
    interval: str | None = None,
) -> StreamingQuery:
    """Update and commit a model with at most ``budget`` prototypes on each micro-batch."""
    if budget < 2:
        raise ValueError(f"the budget must be at least 2, got {budget}")
    commit_log = CommitLog(observations.sparkSession, f"{path}/prototypes")

    def train_on_batch(batch: DataFrame, commit_name: str) -> None:
        prev_prototypes = commit_log.read_latest()
        with cached(_score_batch(batch, run.kernel, prev_prototypes)) as scored:
            prototypes = _update_prototypes(scored, prev_prototypes, run, budget)
        if prototypes is not None:
            commit_log.commit(commit_name, prototypes.coalesce(1))

    return start_foreach_batch(
        to_labeled_points(observations), path, commit_log, train_on_batch, interval
    )


def read_kernel_svm(
    spark: SparkSession, kernel: AnyKernel, path: str
) -> KernelMachines:
    """Load the latest model. Its prototypes include ``n_train``, the training row count."""
    prototypes = CommitLog(spark, f"{path}/prototypes").require_latest()
    return KernelMachines.of({MACHINE: kernel}, prototypes)


def _score_batch(
    batch: DataFrame, kernel: AnyKernel, prototypes: DataFrame | None
) -> DataFrame:
    if prototypes is None:
        return batch.withColumn("score", lit(0.0))
    scored = KernelMachines.of({MACHINE: kernel}, prototypes).score(
        batch.withColumn("own", col("x"))
    )
    return scored.withColumnRenamed("own", "x")


def _update_prototypes(
    scored: DataFrame, prev_prototypes: DataFrame | None, run: SvmRun, budget: int
) -> DataFrame | None:
    """Return the prototype table updated from a scored batch, or None if the batch is empty."""
    n_rows, n_violators = scored.agg(
        count("*"), count_if(expr("y * score < 1"))
    ).first()
    if not n_rows:
        return None
    sample_size = budget if prev_prototypes is None else budget // 2
    sampled_violators = collect_sample(
        filter_margin_violations(scored), sample_size, n_violators
    )
    candidates = sampled_violators.select([ID, "x"]).rename_columns(
        ["proto_id", "coords"]
    )
    candidates = candidates.append_column("weight", pa.array(np.zeros(len(candidates))))
    n_seen = 0
    if prev_prototypes is not None:
        prev_table = prev_prototypes.toArrow()
        n_seen = prev_table["n_train"][0].as_py()
        candidates = pa.concat_tables(
            [
                prev_table.select(candidates.column_names).cast(candidates.schema),
                candidates,
            ]
        )

    # The L2 and proximal terms combine into one quadratic centred on the scaled-down old weights.
    n_total = n_seen + n_rows
    coords = to_matrix(candidates["coords"])
    centre = candidates["weight"].to_numpy() * (n_seen / n_total)
    weights = solve_weights(
        scored, n_rows, run.kernel, coords, run.reg * n_total / n_rows, centre
    )
    retained_idx, weights = _reduce_to_budget(
        regularized_gram_matrix(run.kernel, coords), weights, budget
    )
    proto_ids = candidates["proto_id"].to_numpy()[retained_idx]
    prototypes = prototype_table(
        scored.sparkSession, proto_ids, coords[retained_idx], weights
    )
    return prototypes.withColumn("n_train", lit(n_total).cast("long"))


def _reduce_to_budget(
    gram: np.ndarray, weights: np.ndarray, budget: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the retained prototype indices and the weights that best approximate the model."""
    retained_idx = np.arange(len(weights))
    gram_inv = np.linalg.inv(gram)
    while len(retained_idx) > budget:
        drop_idx = np.argmin(weights**2 / gram_inv.diagonal())
        keep_mask = np.arange(len(retained_idx)) != drop_idx
        projection = gram_inv[:, drop_idx] / gram_inv[drop_idx, drop_idx]
        retained_idx = retained_idx[keep_mask]
        weights = (weights - weights[drop_idx] * projection)[keep_mask]
        gram_inv = (gram_inv - np.outer(projection, gram_inv[drop_idx]))[
            np.ix_(keep_mask, keep_mask)
        ]
    return retained_idx, weights
