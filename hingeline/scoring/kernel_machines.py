"""Kernel machine scoring: ``score(x) = sum(weight * kernel(x, coords))``, with no bias term.

Models are saved as two tables: a catalogue ``(machine, kernel, sigma, poly_degree, poly_offset)``
and their prototypes ``(proto_id, machine, coords, weight)``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
)

from hingeline.functions.kernels import (
    AnyKernel,
    ColumnKernel,
    Kernel,
    weighted_kernel_sums,
)
from hingeline.functions.losses import hinge_loss
from hingeline.functions.matrices import to_matrix
from hingeline.operators.distribution import cross_join_entries
from hingeline.scoring.additive import (
    MAX_BROADCAST_BYTES,
    AdditiveModels,
    ModelTableLayout,
    Predictor,
)
from hingeline.sources.tables import create_local_dataframe, read_table, table_path
from hingeline.sources.workspace import materialize

CATALOGUE_TABLE = "kernel_machines"
PROTOTYPES_TABLE = "prototypes"
CATALOGUE_SCHEMA = (
    "machine string, kernel string, sigma double, poly_degree int, poly_offset double"
)


def saved_kernel(entry: Mapping) -> Kernel:
    """Return the built-in kernel described by a catalogue row."""
    return Kernel(
        entry["kernel"], entry["sigma"], entry["poly_degree"], entry["poly_offset"]
    )


@dataclass(frozen=True)
class KernelMachines:
    """A set of kernel machines. A machine with no prototypes scores every row as 0.

    Attributes:
        catalogue: One row per machine.
        prototypes: The machines' weighted points. There is no limit on their number.
        kernel_of: Maps a catalogue row to its kernel. Override it to use a custom kernel.
        max_shipped_bytes: Size threshold above which prototypes are not broadcast.
    """

    catalogue: DataFrame
    prototypes: DataFrame
    kernel_of: Callable[[Mapping], AnyKernel] = saved_kernel
    max_shipped_bytes: int = MAX_BROADCAST_BYTES

    @classmethod
    def of(
        cls, kernels: Mapping[str, AnyKernel], prototypes: DataFrame
    ) -> KernelMachines:
        """Build machines from a name-to-kernel map. Custom kernels are catalogued as ``custom``."""
        entries = [
            (
                (name, kernel.name, kernel.sigma, kernel.degree, kernel.offset)
                if isinstance(kernel, Kernel)
                else (name, "custom", None, None, None)
            )
            for name, kernel in kernels.items()
        ]
        catalogue = create_local_dataframe(
            prototypes.sparkSession, entries, CATALOGUE_SCHEMA
        )
        return cls(catalogue, prototypes, lambda entry: kernels[entry["machine"]])

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> KernelMachines:
        """Load the catalogue and prototype tables from ``model_dir``."""
        return cls(
            read_table(spark, model_dir, CATALOGUE_TABLE),
            read_table(spark, model_dir, PROTOTYPES_TABLE),
        )

    def save(self, model_dir: str) -> None:
        """Write the catalogue and prototype tables to ``model_dir``, failing if either exists."""
        self.prototypes.write.parquet(table_path(model_dir, PROTOTYPES_TABLE))
        self.catalogue.write.parquet(table_path(model_dir, CATALOGUE_TABLE))

    def score(self, points: DataFrame) -> DataFrame:
        """Replace ``x`` with ``(machine, score)`` for all machines, or the one a row specifies."""
        return self._models.score(points)

    def objective(self, points: DataFrame, reg: float) -> DataFrame:
        """Compute each machine's mean hinge loss plus ``reg / 2`` times its squared norm.

        Output columns are ``(machine, n, n_violations, hinge_loss, sq_norm, objective)``.
        """
        margin = col("y") * col("score")
        losses = (
            self.score(points.select("x", "y"))
            .groupBy("machine")
            .agg(
                count("*").alias("n"),
                count_if(margin < 1).alias("n_violations"),
                avg(hinge_loss(margin)).alias("hinge_loss"),
            )
        )
        # The squared norm is the weighted sum of the machine's scores at its own prototypes.
        norms = (
            self.score(self.prototypes.selectExpr("machine", "weight", "coords AS x"))
            .groupBy("machine")
            .agg(F.sum(col("weight") * col("score")).alias("sq_norm"))
        )
        return (
            self.catalogue.select("machine")
            .join(losses, "machine", "left")
            .join(norms, "machine", "left")
            .fillna(0, ["n", "n_violations", "sq_norm"])
            .withColumn("objective", col("hinge_loss") + reg * col("sq_norm") / 2)
        )

    def single_precision_report(self, points: DataFrame) -> DataFrame:
        """Report the score error from storing features, prototypes and weights as 32-bit floats.

        Output columns are ``(machine, n, mean_shift, max_shift, n_flipped)``. A shift is the error
        relative to the score's magnitude, or to the margin of 1 for smaller scores, so that a few
        large scores do not dominate. ``n_flipped`` counts rows whose predicted class changes.
        """
        float32_prototypes = self.prototypes.withColumns(
            {
                "coords": col("coords").cast("array<float>"),
                "weight": col("weight").cast("float").cast("double"),
            }
        )
        baseline = self.score(
            points.select("x", col("x").cast("array<float>").alias("narrow_x"))
        )
        comparison = replace(self, prototypes=float32_prototypes).score(
            baseline.selectExpr("machine", "score AS exact", "narrow_x AS x")
        )
        relative_error = expr("abs(score - exact) / greatest(abs(exact), 1)")
        return comparison.groupBy("machine").agg(
            count("*").alias("n"),
            avg(relative_error).alias("mean_shift"),
            F.max(relative_error).alias("max_shift"),
            count_if(expr("(score > 0) != (exact > 0)")).alias("n_flipped"),
        )

    @cached_property
    def _models(self) -> AdditiveModels:
        get_kernel = self.kernel_of

        def compile_machine(table: pa.Table) -> Predictor:
            kernel = get_kernel(table.slice(0, 1).to_pylist()[0])
            table = table.filter(table["weight"].is_valid()).sort_by("proto_id")
            return _build_predictor(
                kernel, to_matrix(table["coords"]), table["weight"].to_numpy()
            )

        prototypes = self.prototypes.select("machine", "proto_id", "coords", "weight")
        model_table = self.catalogue.join(
            prototypes.where("weight != 0"), "machine", "left"
        )
        layout = _layout("machine", ["score"], compile_machine)
        return AdditiveModels(model_table, layout, self.max_shipped_bytes)


def score_native(
    points: DataFrame, prototypes: DataFrame, kernel: ColumnKernel
) -> DataFrame:
    """Replace ``x`` with ``(machine, score)`` for every machine in ``prototypes``, all in the JVM.

    Terms are aggregated map-side, so only one sum per row and machine is shuffled.
    """
    indexed = materialize(
        points.withColumn("_row", monotonically_increasing_id()), "to-score"
    )
    terms = cross_join_entries(
        indexed.select("_row", "x"), prototypes.select("machine", "coords", "weight")
    )
    score = F.sum(col("weight") * kernel.column("x", "coords")).alias("score")
    return (
        indexed.drop("x")
        .join(terms.groupBy("_row", "machine").agg(score), "_row")
        .drop("_row")
    )


def score_candidates(
    points: DataFrame,
    prototypes: DataFrame,
    group_col: str,
    kernels: Sequence[AnyKernel],
) -> DataFrame:
    """Replace ``x`` with ``scores``, holding one score per candidate machine in the point's group.

    ``prototypes`` has columns ``(group_col, candidate, proto_id, coords, weight)``, where
    ``candidate`` is an index into ``kernels``. Candidates with the same kernel reuse kernel
    evaluations at shared prototypes.
    """

    def compile_candidates(table: pa.Table) -> Predictor:
        _, first_idx, inverse_idx = np.unique(
            table["proto_id"], return_index=True, return_inverse=True
        )
        coords = to_matrix(table["coords"])[first_idx]
        weights = np.zeros((len(kernels), len(first_idx)))
        weights[table["candidate"].to_numpy(), inverse_idx] = table["weight"].to_numpy()

        def predict(x: np.ndarray) -> np.ndarray:
            scores = np.empty((len(kernels), len(x)))
            for kernel in set(kernels):
                kernel_mask = [other == kernel for other in kernels]
                scores[kernel_mask] = weighted_kernel_sums(
                    kernel, x, coords, weights[kernel_mask]
                )
            return scores.T

        return predict

    output_cols = [f"_candidate_{i}" for i in range(len(kernels))]
    layout = _layout(group_col, output_cols, compile_candidates)
    scored = AdditiveModels(prototypes, layout).score(points)
    return scored.withColumn("scores", array(*output_cols)).drop(*output_cols)


def _layout(
    name_col: str,
    output_cols: Sequence[str],
    compile_prototypes: Callable[[pa.Table], Predictor],
) -> ModelTableLayout:
    row_bytes_expr = "64 + 8 * greatest(size(coords), 0)"
    return ModelTableLayout(
        name_col,
        "proto_id",
        output_cols,
        compile_prototypes,
        row_bytes_expr,
        points_per_tile=50_000,
    )


def _build_predictor(
    kernel: AnyKernel, coords: np.ndarray, weights: np.ndarray
) -> Predictor:
    """Build the scoring function for one machine.

    Linear and quadratic machines are pre-aggregated into explicit coefficients, so their scoring
    cost does not grow with the number of prototypes.
    """
    kernel_name = kernel.name if isinstance(kernel, Kernel) and len(weights) else None
    if kernel_name == "linear":
        primal_weights = weights @ coords
        return lambda x: np.vecdot(x, primal_weights)[:, None]
    if (
        kernel_name == "polynomial"
        and kernel.degree == 2
        and len(weights) > coords.shape[1]
    ):
        constant = kernel.offset**2 * weights.sum()
        linear = 2 * kernel.offset * (weights @ coords)
        quadratic = (coords.T * weights) @ coords
        return (
            lambda x: constant
            + np.vecdot(np.einsum("nd,de->ne", x, quadratic) + linear, x)[:, None]
        )
    return lambda x: weighted_kernel_sums(kernel, x, coords, weights)[:, None]
