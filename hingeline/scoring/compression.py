"""Kernel thinning to compress a model that has one prototype per table row.

Exact scoring is O(rows * prototypes). Thinning repeatedly halves the prototypes and doubles the
weights of those retained. Within each block, a self-balancing walk (Alweiss, Liu and Sawhney, 2021;
Dwivedi and Mackey, 2021) selects the half to retain, biasing each choice to offset the accumulated
error at that prototype. A block's error at any point is then on the order of one prototype's
contribution, whereas with random sampling it would grow with the square root of the block size.

Block errors are independent and zero-mean, so the total variance can be bounded in advance. The
bound holds throughout the feature space, regardless of the data, and sets the stopping criterion.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hingeline.functions.hashing import DEFAULT_SEED, hash_bucket
from hingeline.functions.kernels import Kernel, weighted_kernel_sums
from hingeline.functions.matrices import slices, to_matrix
from hingeline.operators.distribution import repartition_by_keys
from hingeline.operators.features import ID
from hingeline.sources.workspace import materialize

BLOCK_POINTS = 4096
POINTS_PER_STRIDE = 256
# Error threshold, in units of one prototype's contribution, at which the walk's next step becomes
# deterministic. A block's error variance is at most about half this value.
THINNING_THRESHOLD_FACTOR = 4.0
# Number of standard deviations of the total error that must fall within the tolerance.
CONFIDENCE_Z_SCORE = 4.0


def build_thinned_mean_machine(
    points_df: DataFrame, kernel: Kernel, tolerance: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build prototypes ``(proto_id, coords, weight)`` approximating ``mean(y * kernel(., x))``.

    Each score's error exceeds ``tolerance`` with a probability of about 1 in 15,000, and exceeds
    three times that with negligible probability. The prototype count depends only on the tolerance:
    8,000 to 16,000 at 0.001. Runtime is linear in the number of ``(row_id, x, y)`` input rows.
    """
    if kernel.name != "RBF":
        raise ValueError(
            f"the error bound needs a kernel of at most 1, not {kernel.name!r}"
        )
    n_rows = max(points_df.count(), 1)
    retained_df = points_df.select(ID, "x", "y")
    variance = 0.0
    for n_halvings in itertools.count():
        weight = 2**n_halvings / n_rows
        n_blocks = math.ceil(1 / weight / BLOCK_POINTS)
        variance += n_blocks * THINNING_THRESHOLD_FACTOR / 2 * weight**2
        if CONFIDENCE_Z_SCORE * math.sqrt(variance) > tolerance:
            break
        bucketed_df = retained_df.withColumn(
            "block", hash_bucket(n_blocks, lit(n_halvings), ID)
        )
        grouped = repartition_by_keys(bucketed_df, "block", at_most=n_blocks).groupBy(
            "block"
        )
        retained_df = grouped.applyInArrow(
            _make_halving_fn(kernel, seed, n_halvings), retained_df.schema
        )
    thinned_df = retained_df.select(ID, "x", col("y") * weight).toDF(
        "proto_id", "coords", "weight"
    )
    return materialize(thinned_df, "thinned-prototypes")


def _make_halving_fn(kernel: Kernel, *seeds: int) -> Callable[[pa.Table], pa.Table]:
    def halve_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(ID)
        x = to_matrix(block["x"])
        y = block["y"].to_numpy()
        rng = np.random.default_rng([*seeds, block["block"][0].as_py()])
        thresholds = rng.uniform(
            -THINNING_THRESHOLD_FACTOR, THINNING_THRESHOLD_FACTOR, len(x)
        )
        # Retaining a prototype adds its contribution a second time; dropping it subtracts it.
        weight_deltas = np.zeros(len(x))
        for stride in slices(len(x), POINTS_PER_STRIDE):
            processed = slice(stride.start)
            errors = weighted_kernel_sums(
                kernel, x[stride], x[processed], weight_deltas[processed]
            )
            for offset, kernel_row in enumerate(kernel.against(x[stride])(x[stride])):
                index = stride.start + offset
                weight_deltas[index] = (
                    1.0 if thresholds[index] > errors[offset] else -1.0
                )
                errors += weight_deltas[index] * kernel_row
        return block.drop_columns("block").filter(weight_deltas == y)

    return halve_block
