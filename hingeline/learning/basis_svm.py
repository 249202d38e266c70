"""A kernel SVM trained on the full dataset, with its prototypes restricted to a small basis.

This is the Nystroem approximation (Williams and Seeger, 2001). The loss is summed over the whole
table in every pass, and the penalty is the exact kernel norm of the model. Only the choice of
prototypes is approximate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hingeline.functions.kernels import AnyKernel, regularized_gram_matrix
from hingeline.functions.matrices import to_list_array, to_matrix
from hingeline.learning.linear import ALL_CELLS
from hingeline.learning.packed import PackedPoints
from hingeline.learning.shared_passes import (
    ProximalNewtonSolver,
    Regularizer,
    TrainingSet,
    minimize,
)
from hingeline.operators.features import ID
from hingeline.operators.sampling import collect_sample
from hingeline.scoring.kernel_machines import KernelMachines

MACHINE = "svm"
BASIS_SIZE = 256

# Below this tolerance, the basis approximation error outweighs any gain from further optimization.
OBJECTIVE_TOLERANCE = 5e-4


def fit_basis_svm(
    points_df: DataFrame, kernel: AnyKernel, reg: float, basis_size: int = BASIS_SIZE
) -> KernelMachines:
    """Minimize ``mean hinge loss + reg * |f|^2 / 2`` over a basis of ``basis_size`` sample rows."""
    if not reg > 0:
        raise ValueError(f"reg must be positive, got {reg}")
    n_rows = points_df.count()
    if not n_rows:
        raise ValueError("cannot train on an empty training table")
    sample = collect_sample(points_df, basis_size, n_rows)
    basis = to_matrix(sample["x"])
    weights = solve_weights(points_df, n_rows, kernel, basis, reg, np.zeros(len(basis)))
    prototypes_df = prototype_table(
        points_df.sparkSession, sample[ID].to_numpy(), basis, weights
    )
    return KernelMachines.of({MACHINE: kernel}, prototypes_df)


def solve_weights(
    points_df: DataFrame,
    n_rows: int,
    kernel: AnyKernel,
    basis: np.ndarray,
    reg: float,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimize ``mean hinge loss + reg * |f - g|^2 / 2``.

    ``g`` is the model defined by ``prior_weights``.
    """
    regularizer = Regularizer(
        reg * regularized_gram_matrix(kernel, basis), centre=prior_weights
    )
    solver = ProximalNewtonSolver(
        "svm", regularizer, prior_weights, OBJECTIVE_TOLERANCE
    )
    with PackedPoints(points_df) as packed:
        minimize(
            packed.run_pass,
            [TrainingSet(ALL_CELLS, n_rows, kernel.against(basis), [solver])],
        )
    return solver.coefs


def prototype_table(
    spark: SparkSession, ids: np.ndarray, coords: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """Build the prototypes DataFrame for the model named ``MACHINE``."""
    columns = {"proto_id": ids, "coords": to_list_array(coords), "weight": weights}
    return spark.createDataFrame(
        pa.table({"machine": pa.repeat(MACHINE, len(ids)), **columns})
    )
