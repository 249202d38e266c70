"""Soft-margin kernel SVMs trained by averaged stochastic subgradient descent (kernel Pegasos).

Every row has a coefficient ``b``, initially 0. Step ``t`` forms the model ``b / (reg * t)`` and
samples a mini-batch of rows; each sample whose margin under that model is below 1 adds
``y / batch_size`` to its ``b``. The result is the average of the models from all steps. See
Shalev-Shwartz, Singer, Srebro and Cotter, Mathematical Programming 127, 2011.

Only sampled rows matter, so the full Gram matrix is never needed, and the training state is a log
of the samples that triggered updates. Steps are grouped into *stages*. A stage's samples are first
scored against the update log of earlier stages, which dominates a long run and is distributed
across the cluster. The stage's own steps are then replayed in order, with a bounded number of
samples per task.
"""

from __future__ import annotations

import hashlib
import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    expr,
    lit,
    map_from_arrays,
    xxhash64,
)

from hingeline.functions.kernels import AnyKernel, Kernel, weighted_kernel_sums
from hingeline.functions.matrices import to_matrix
from hingeline.functions.vectors import literal_at
from hingeline.operators.candidates import CandidateAreas, candidate_roc_areas
from hingeline.operators.distribution import (
    repartition_by_keys,
    repartition_across_cores,
)
from hingeline.operators.sampling import DrawSchedule, sample_rows_with_replacement
from hingeline.scoring.kernel_machines import KernelMachines, score_candidates
from hingeline.sources.commits import CommitLog
from hingeline.sources.tables import create_local_dataframe
from hingeline.sources.workspace import (
    materialize,
    materialize_with_count,
    new_scratch_path,
)

SAMPLES_PER_TASK = 8192


@dataclass(frozen=True)
class SvmRun:
    """Training settings for one SVM: its kernel, regularisation strength and sample population."""

    kernel: AnyKernel = Kernel()
    reg: float = 0.2
    population: int = 0

    def __post_init__(self) -> None:
        if not self.reg > 0:
            raise ValueError(f"reg must be positive, got {self.reg}")


def train_kernel_svms(
    points_df: DataFrame,
    runs: Mapping[str, SvmRun],
    schedule: DrawSchedule = DrawSchedule(),
    state_path: str | None = None,
    steps_per_save: int | None = None,
) -> KernelMachines:
    """Train one named SVM per run on ``(row_id, x, y)``; all runs use the same samples.

    A prototype's ``proto_id`` is its ``row_id``, and ``n_updates`` counts the updates it triggered.

    The update log is checkpointed to ``state_path`` at least every ``steps_per_save`` steps. A
    later call with the same path and data resumes from the last checkpoint, and may request more
    steps. Resuming raises ``ValueError`` if the kernels or settings differ, or if the checkpointed
    steps would now sample different rows.
    """
    return train_on_samples(
        sample_rows_with_replacement(points_df, schedule),
        runs,
        schedule,
        state_path,
        steps_per_save,
    )


def train_on_samples(
    samples_df: DataFrame,
    runs: Mapping[str, SvmRun],
    schedule: DrawSchedule,
    state_path: str | None = None,
    steps_per_save: int | None = None,
    draws_per_task: int = SAMPLES_PER_TASK,
) -> KernelMachines:
    """Like :func:`train_kernel_svms`, on existing samples ``(population, step, slot, row_id, x, y)``."""
    updates_df = _build_update_log(
        samples_df, runs, schedule, state_path, steps_per_save, draws_per_task
    )
    prototypes_df = materialize(
        _average_updates(updates_df, runs, schedule), "prototypes"
    )
    return KernelMachines.of(
        {name: run.kernel for name, run in runs.items()}, prototypes_df
    )


def evaluate_by_step_count(
    train_df: DataFrame,
    test_df: DataFrame,
    run: SvmRun,
    batch_size: int,
    step_counts: Sequence[int],
) -> DataFrame:
    """Return ``(steps, n_prototypes, n_test, roc_area)`` for the model at each step count.

    Only the longest run is trained, since a shorter run's updates are a prefix of its update log.
    """
    runs = {"svm": run}
    schedule = DrawSchedule(max(step_counts), batch_size)
    updates_df = _build_update_log(
        sample_rows_with_replacement(train_df, schedule), runs, schedule
    )
    candidate_dfs = (
        _average_updates(updates_df, runs, replace(schedule, steps=steps)).withColumn(
            "candidate", lit(i)
        )
        for i, steps in enumerate(step_counts)
    )
    prototypes_df = materialize(
        reduce(DataFrame.unionByName, candidate_dfs), "prototypes"
    )
    prototype_counts = dict(prototypes_df.groupBy("candidate").count().collect())
    if not prototype_counts:
        raise ValueError("a machine needs at least two steps to have prototypes")
    points_df = test_df.select(lit("svm").alias("machine"), "x", "y")
    scored_df = score_candidates(
        points_df, prototypes_df, "machine", [run.kernel] * len(step_counts)
    )
    empty_metrics = CandidateAreas.without_rows(len(step_counts))
    metrics = candidate_roc_areas(scored_df, "machine").get("svm", empty_metrics)
    return create_local_dataframe(
        train_df.sparkSession,
        [
            (s, prototype_counts.get(i, 0), metrics.n, metrics.roc_areas[i])
            for i, s in enumerate(step_counts)
        ],
        "steps int, n_prototypes long, n_test long, roc_area double",
    )


def _build_update_log(
    samples_df: DataFrame,
    runs: Mapping[str, SvmRun],
    schedule: DrawSchedule,
    state_path: str | None = None,
    steps_per_save: int | None = None,
    draws_per_task: int = SAMPLES_PER_TASK,
) -> DataFrame:
    """Run the stages that are not yet checkpointed and return the full update log."""
    spark = samples_df.sparkSession
    samples_df, n_samples = materialize_with_count(samples_df, "draws")
    if not n_samples:
        raise ValueError("cannot train on an empty training table")
    settings_hash = _fingerprint(runs, schedule)
    # Without a state path there is no checkpoint to resume or validate, so skip the digests.
    digests = (
        _compute_sample_digests(samples_df, schedule)
        if state_path
        else [0] * (schedule.steps + 1)
    )

    def format_commit_name(step: int) -> str:
        return f"{settings_hash}-{digests[step]:016x}-{step}"

    run_populations = [(name, run.population) for name, run in runs.items()]
    runs_df = broadcast(
        create_local_dataframe(spark, run_populations, "machine string, population int")
    )
    samples_df = samples_df.join(runs_df, "population").selectExpr(
        "machine", "step", "slot", "row_id AS proto_id", "x AS coords", "y"
    )

    kernels = {name: run.kernel for name, run in runs.items()}
    log = CommitLog(spark, state_path or new_scratch_path(spark, "svm-updates"))
    steps_per_stage = max(1, draws_per_task // schedule.batch_size)
    steps_per_stage = min(steps_per_stage, steps_per_save or steps_per_stage)
    for completed_steps in range(
        _count_saved_steps(log, settings_hash, digests), schedule.steps, steps_per_stage
    ):
        last_step = min(completed_steps + steps_per_stage, schedule.steps)
        stage_df = samples_df.where(col("step").between(completed_steps + 1, last_step))
        stage_df = _with_prior_kernel_sums(stage_df, kernels, log.read_all())
        log.commit(
            format_commit_name(last_step),
            _compute_stage_updates(stage_df, runs, schedule.batch_size, draws_per_task),
        )
    return log.read_all()


def _with_prior_kernel_sums(
    stage_df: DataFrame, kernels: Mapping[str, AnyKernel], updates_df: DataFrame | None
) -> DataFrame:
    """Add ``score``: the sum of ``y * kernel`` between each sample and all earlier updates."""
    if updates_df is None:
        return stage_df.withColumn("score", lit(0.0))
    prior_models = KernelMachines.of(kernels, _sum_by_row(updates_df, col("y")))
    return prior_models.score(
        repartition_across_cores(stage_df).withColumn("x", col("coords"))
    )


def _compute_stage_updates(
    stage_df: DataFrame,
    runs: Mapping[str, SvmRun],
    batch_size: int,
    draws_per_task: int,
) -> DataFrame:
    """Return the samples in a stage that violate the margin."""

    def replay_steps(samples: pa.Table) -> pa.Table:
        samples = samples.sort_by([("step", "ascending"), ("slot", "ascending")])
        violates_margin = _find_margin_violators(
            samples, runs[samples["machine"][0].as_py()], batch_size
        )
        return samples.filter(violates_margin).drop_columns("score")

    # A batch too large for one task forms its own stage. Its samples do not affect each other,
    # so it can be sharded across tasks.
    sharded_df = stage_df.withColumn("share", expr(f"slot div {draws_per_task}"))
    n_groups = len(runs) * math.ceil(batch_size / draws_per_task)
    return (
        repartition_by_keys(sharded_df, "machine", "share", at_most=n_groups)
        .groupBy("machine", "share")
        .applyInArrow(replay_steps, sharded_df.drop("score").schema)
        .drop("share")
    )


def _find_margin_violators(
    samples: pa.Table, run: SvmRun, batch_size: int
) -> np.ndarray:
    """Return a mask of the samples that violate the margin at their step.

    ``samples`` must belong to a single run and be sorted by step.
    """
    x = to_matrix(samples["coords"])
    y = samples["y"].to_numpy()
    steps = samples["step"].to_numpy()
    kernel_sums = samples["score"].to_numpy().copy()
    violates_margin = np.zeros(len(y), dtype=bool)

    # Bisecting the step range applies updates to later samples in a few large kernel products.
    def mark_violators(start: int, end: int) -> None:
        if steps[start] == steps[end - 1]:
            margins = (
                y[start:end]
                * kernel_sums[start:end]
                / batch_size
                / (run.reg * steps[start])
            )
            violates_margin[start:end] = margins < 1
            return
        middle = np.searchsorted(
            steps, (steps[start] + steps[end - 1]) // 2, side="right"
        )
        mark_violators(start, middle)
        update_idx = start + np.flatnonzero(violates_margin[start:middle])
        kernel_sums[middle:end] += weighted_kernel_sums(
            run.kernel, x[middle:end], x[update_idx], y[update_idx]
        )
        mark_violators(middle, end)

    mark_violators(0, len(y))
    return violates_margin


def _average_updates(
    updates_df: DataFrame, runs: Mapping[str, SvmRun], schedule: DrawSchedule
) -> DataFrame:
    """Average the models of all steps, weighting an update by ``1 / t`` in each later step ``t``."""
    harmonic_tails = np.append(
        np.cumsum(1 / np.arange(schedule.steps, 0, -1))[::-1], 0.0
    )
    reg_by_run = map_from_arrays(
        lit(list(runs)), lit([float(run.reg) for run in runs.values()])
    )
    n_samples = schedule.steps * schedule.batch_size
    weight = (
        col("y")
        * literal_at(harmonic_tails.tolist(), "step")
        / (reg_by_run[col("machine")] * n_samples)
    )
    return _sum_by_row(updates_df.where(col("step") <= schedule.steps), weight).where(
        "weight != 0"
    )


def _sum_by_row(updates_df: DataFrame, weight: Column) -> DataFrame:
    return updates_df.groupBy("machine", "proto_id", "coords").agg(
        F.sum(weight).alias("weight"), count("*").alias("n_updates")
    )


def _fingerprint(runs: Mapping[str, SvmRun], schedule: DrawSchedule) -> str:
    settings = repr((sorted(runs.items()), schedule.batch_size, schedule.seed))
    return hashlib.sha256(settings.encode()).hexdigest()[:12]


def _compute_sample_digests(samples_df: DataFrame, schedule: DrawSchedule) -> list[int]:
    """Return a cumulative digest of the sampled row ids and values for each step, starting at 0."""
    digest = bit_xor(xxhash64("population", "step", "slot", "row_id", "x", "y"))
    digest_by_step = dict(samples_df.groupBy("step").agg(digest).collect())
    unsigned_digests = (
        digest_by_step.get(step, 0) % 2**64 for step in range(schedule.steps + 1)
    )
    return list(accumulate(unsigned_digests, operator.xor))


def _count_saved_steps(
    log: CommitLog, settings_hash: str, digests: Sequence[int]
) -> int:
    saved_steps = [0]
    for saved_settings_hash, saved_digest, step in (
        name.split("-") for name in log.folders()
    ):
        if saved_settings_hash != settings_hash:
            raise ValueError(f"the state at {log.path} was trained with other settings")
        if int(step) < len(digests) and int(saved_digest, 16) != digests[int(step)]:
            raise ValueError(f"the state at {log.path} was trained on other rows")
        saved_steps.append(int(step))
    return max(saved_steps)
