"""Compute kernel and distance matrices in long format, using tiles of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_max, array_min, size, when

from hingeline.functions.kernels import ColumnKernel
from hingeline.functions.matrices import to_matrix
from hingeline.operators.distribution import TileSide, replicate_to_tiles, tiles

POINTS_PER_BLOCK = 256

# Takes two matrices with one point per row and returns a value for every pair of rows, e.g.
# ``Kernel.matrix``, ``CustomKernel.matrix`` or ``exact_sq_distances``.
Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]


def filter_finite_coords(df: DataFrame) -> DataFrame:
    """Keep rows whose ``coords`` array is non-null, non-empty and contains only finite values."""
    return df.where(
        (array_max("coords") < math.inf)
        & (array_min("coords") > -math.inf)
        & (size(array_compact("coords")) == size("coords"))
    )


def compute_pairwise_values(
    left: DataFrame,
    right: DataFrame,
    measures: Mapping[str, Measure],
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Compute each measure for every pair of left and right points in the same batch.

    Both inputs must have ``(point_id, batch_id, coords)`` with finite coordinates. Pass the same
    DataFrame twice to get Gram matrices. Values are null where the vector lengths differ.

    Returns ``(left_id, right_id, batch_id, *measures)``, with one row per matrix entry. Only points
    are shuffled, never pairs, and large batches are split into tiles of about ``points_per_block``
    points per side.
    """

    def compute_tile(rows: pa.Table, columns: pa.Table) -> pa.Table:
        values = np.zeros((len(measures), len(rows), len(columns)))
        row_lengths = _get_coord_lengths(rows)
        column_lengths = _get_coord_lengths(columns)
        for length in np.intersect1d(row_lengths, column_lengths):
            row_mask = row_lengths == length
            column_mask = column_lengths == length
            a = to_matrix(rows["coords"].filter(row_mask))
            b = to_matrix(columns["coords"].filter(column_mask))
            for matrix, measure in zip(values, measures.values()):
                matrix[np.ix_(row_mask, column_mask)] = measure(a, b)
        length_mismatch = (row_lengths[:, None] != column_lengths).ravel()
        return pa.table(
            {
                "left_id": np.repeat(rows["point_id"].to_numpy(), len(columns)),
                "right_id": np.tile(columns["point_id"].to_numpy(), len(rows)),
                "batch_id": np.repeat(rows["batch_id"].to_numpy(), len(columns)),
                **{
                    name: pa.array(v.ravel(), mask=length_mismatch)
                    for name, v in zip(measures, values)
                },
            }
        )

    def build_tile_side(df: DataFrame) -> TileSide:
        points = df.selectExpr("bigint(point_id)", "bigint(batch_id)", "coords")
        return TileSide(points, ["point_id"], points_per_block)

    fields = ["left_id long", "right_id long", "batch_id long"]
    fields += [f"{name} double" for name in measures]
    return tiles(
        build_tile_side(left), build_tile_side(right), "batch_id"
    ).applyInArrow(compute_tile, ", ".join(fields))


def compute_pairwise_native(
    left: DataFrame,
    right: DataFrame,
    kernel: ColumnKernel,
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Compute pairwise kernel values by joining on the tile keys, without a Python UDF.

    Equivalent to :func:`compute_pairwise_values` with a single measure named ``value``.
    """

    def build_tile_side(df: DataFrame, prefix: str) -> TileSide:
        points = df.selectExpr(
            f"point_id AS {prefix}_id", "batch_id", f"coords AS {prefix}_x"
        )
        return TileSide(points, [f"{prefix}_id"], points_per_block)

    left_tiles, right_tiles = replicate_to_tiles(
        build_tile_side(left, "left"), build_tile_side(right, "right"), "batch_id"
    )
    value = when(size("left_x") == size("right_x"), kernel.column("left_x", "right_x"))
    pairs = left_tiles.join(right_tiles, ["batch_id", "_left", "_right"])
    return pairs.select("left_id", "right_id", "batch_id", value.alias("value"))


def _get_coord_lengths(points: pa.Table) -> np.ndarray:
    return points["coords"].combine_chunks().value_lengths().to_numpy()
