"""An exact nearest-neighbor join between two large tables of points.

The feature space is partitioned into cells, and the join shuffles by cell twice. The first pass
searches each query's own cell, giving an upper bound on the distance to its neighbors. The second
searches only the other cells within that bound. No possible nearest neighbor is skipped, and almost
all pairs are pruned. As with any spatial index, pruning works well for tens of features and poorly
for hundreds.

The driver computes the initial splits. Oversized cells are split again on the executors, as many
times as needed, and those splits are stored in tables, so cell size is bounded for any input size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from hingeline.functions.hashing import hash_bucket
from hingeline.functions.matrices import coalesce_batches, slices, to_matrix
from hingeline.functions.split_tree import LeafRows, SplitTree
from hingeline.operators.distribution import (
    TileSide,
    repartition_by_keys,
    broadcast_or_materialize,
    tiles,
)
from hingeline.operators.features import ID
from hingeline.operators.ordering import top_per_group
from hingeline.operators.sampling import collect_sample
from hingeline.sources.workspace import materialize

POINTS_PER_CELL = 16_384
CELLS_PER_SPLIT = 4096
# A cell is split again if it exceeds the target number of points by this factor.
OVERSIZED_CELL_FACTOR = 4
SAMPLES_PER_CELL = 16
MIN_SAMPLES = 8192

ROWS_PER_TILE = 131_072
POINTS_PER_LEAF = 256
QUERIES_PER_MATMUL = 1024
ROUTING_BLOCK_BYTES = 16 << 20


def find_nearest_neighbors(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    points_per_cell: int = POINTS_PER_CELL,
    rows_per_tile: int = ROWS_PER_TILE,
    cells_per_cut: int = CELLS_PER_SPLIT,
) -> DataFrame:
    """Return ``(query_id, place, point_id, sq_distance)`` for each query's ``k`` nearest points.

    Both tables hold ``(row_id, x)`` with unique ids and finite features. Ties go to the lower id.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    tree = _build_split_tree(points.select(ID, "x"), points_per_cell, cells_per_cut)
    points = _drop_excess_duplicates(
        points.selectExpr(f"bigint({ID}) AS point_id", "x"), k
    )
    points = materialize(_assign_to_cells(points, tree), "cell-points")
    queries = _assign_to_cells(
        queries.selectExpr(f"bigint({ID}) AS query_id", "x"), tree
    )
    queries = materialize(queries, "cell-queries")
    tree.set_boxes(_compute_bounding_boxes(points))
    split_levels = []
    while not (
        splits := _split_oversized_cells(points, points_per_cell, cells_per_cut)
    ).isEmpty():
        points, queries = (
            _route_to_subcells(rows, splits, _find_containing_leaves)
            for rows in (points, queries)
        )
        split_levels.append(splits)

    def search_cells(probes: DataFrame) -> DataFrame:
        return tiles(
            TileSide(probes, ["query_id"], rows_per_tile),
            TileSide(points, ["point_id"], rows_per_tile),
            "cell",
        ).applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            "query_id long, point_id long, sq_distance double",
        )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_per_group(candidates, ["query_id"], ["sq_distance", "point_id"], k)

    same_cell_matches = materialize(
        select_top_k(search_cells(queries.withColumn("bound", lit(math.inf)))),
        "nearest",
    )
    bounds = same_cell_matches.where(col("place") == k).selectExpr(
        "query_id", "sq_distance AS bound"
    )
    bounded_queries = (
        repartition_by_keys(queries.withColumnRenamed("cell", "home"), "query_id")
        .join(bounds, "query_id", "left")
        .fillna({"bound": math.inf})
    )
    probes = _route_to_cells(
        bounded_queries, partial(_find_leaves_within_bound, tree)
    ).where("cell != home")
    probes = materialize(probes, "cell-visits")
    for splits in split_levels:
        probes = _route_to_subcells(probes, splits, _find_leaves_within_bound).where(
            "cell != home"
        )
    other_cell_matches = search_cells(probes.drop("home"))
    return select_top_k(
        same_cell_matches.drop("place").unionByName(other_cell_matches)
    ).select("query_id", "place", "point_id", "sq_distance")


def _drop_excess_duplicates(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids among duplicates of a point, as only those can be selected.

    Duplicates are detected by a 128-bit hash, because Spark sorts arrays many times more slowly.
    Hashes are counted first, so that only points with too many duplicates are shuffled and sorted.
    """
    fingerprint = {"_high": xxhash64(lit(0), "x"), "_low": xxhash64(lit(1), "x")}
    hashed = points.withColumns(fingerprint)
    frequent_hashes = broadcast_or_materialize(
        hashed.groupBy("_high").count().where(col("count") > k).drop("count")
    )
    duplicates, other_points = (
        hashed.join(frequent_hashes, "_high", how) for how in ("left_semi", "left_anti")
    )
    top_k_duplicates = top_per_group(duplicates, list(fingerprint), ["point_id"], k)
    return other_points.select(*points.columns).union(
        top_k_duplicates.select(*points.columns)
    )


def _build_split_tree(
    points: DataFrame, points_per_cell: int, max_cells: int
) -> SplitTree:
    """Choose cell boundaries from a bounded sample. They affect performance, not the result."""
    n_points = points.count()
    n_cells = min(max(math.ceil(n_points / points_per_cell), 1), max_cells)
    sample = collect_sample(
        points, max(n_cells * SAMPLES_PER_CELL, MIN_SAMPLES), n_points
    )
    return SplitTree(to_matrix(sample["x"]), math.ceil(len(sample) / n_cells))


def _compute_bounding_boxes(
    points: DataFrame,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    extents = (
        points.select("cell", posexplode("x"))
        .groupBy("cell", "pos")
        .agg(F.min("col").alias("low"), F.max("col").alias("high"))
        .groupBy("cell")
        .agg(array_sort(collect_list(struct("pos", "low", "high"))).alias("box"))
        .select("cell", "box.low", "box.high")
        .toArrow()
    )
    return zip(
        extents["cell"].to_pylist(),
        to_matrix(extents["low"]),
        to_matrix(extents["high"]),
    )


def _assign_to_cells(rows: DataFrame, tree: SplitTree) -> DataFrame:
    return _route_to_cells(rows, partial(_find_containing_leaves, tree))


def _find_containing_leaves(tree: SplitTree, rows: pa.Table) -> Iterator[LeafRows]:
    return tree.descend(to_matrix(rows["x"]))


def _find_leaves_within_bound(tree: SplitTree, rows: pa.Table) -> Iterator[LeafRows]:
    return tree.within(to_matrix(rows["x"]), rows["bound"].to_numpy())


def _split_oversized_cells(
    points: DataFrame, points_per_cell: int, max_cells: int
) -> DataFrame:
    """Return ``(cell, tree)`` per oversized cell, built on an executor from a bounded sample."""

    def split_cell(sample: pa.Table) -> pa.Table:
        tree = SplitTree(to_matrix(sample["x"]), SAMPLES_PER_CELL)
        splits = pa.table({"cell": sample["cell"][:1], "tree": [tree.dumps()]})
        return splits if tree.n_leaves > 1 else splits[:0]

    oversized_cells = (
        points.groupBy("cell")
        .count()
        .where(col("count") > OVERSIZED_CELL_FACTOR * points_per_cell)
    )
    sample_size = SAMPLES_PER_CELL * least(
        col("count") / points_per_cell, lit(max_cells)
    )
    is_sampled = hash_bucket(col("count"), "cell", "point_id") < sample_size
    samples = (
        points.join(broadcast_or_materialize(oversized_cells), "cell")
        .where(is_sampled)
        .groupBy("cell")
    )
    return materialize(
        samples.applyInArrow(split_cell, "cell long, tree string"), "cell-cuts"
    )


def _route_to_subcells(
    rows: DataFrame,
    splits: DataFrame,
    route: Callable[[SplitTree, pa.Table], Iterable[LeafRows]],
) -> DataFrame:
    """Route the rows of split cells to their subcells, one bounded block at a time."""
    columns = rows.columns

    def route_block(block: pa.Table, split: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({})
        block = block.select(columns)
        tree = SplitTree.loads(split["tree"][0].as_py(), width=len(block["x"][0]))
        return pa.concat_tables(
            block.take(row_idx).append_column("leaf", [np.full(len(row_idx), leaf)])
            for leaf, row_idx in route(tree, block)
        )

    blocks = tiles(
        TileSide(rows, columns[:1], ROWS_PER_TILE),
        TileSide(splits, ["cell"], 1),
        "cell",
    )
    reassigned = blocks.applyInArrow(
        route_block, rows.withColumn("leaf", col("cell")).schema
    )
    reassigned = reassigned.withColumn("cell", xxhash64("cell", "leaf")).drop("leaf")
    unchanged = rows.join(
        broadcast_or_materialize(splits.select("cell")), "cell", "left_anti"
    )
    return materialize(reassigned.unionByName(unchanged), "cell-rows")


def _route_to_cells(
    rows: DataFrame, route: Callable[[pa.Table], Iterable[LeafRows]]
) -> DataFrame:
    """Emit each row once for every ``cell`` that ``route`` assigns it to."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, ROUTING_BLOCK_BYTES):
            table = table.combine_chunks()
            for cell, row_idx in route(table):
                cell_ids = pa.array(np.full(len(row_idx), cell))
                yield from table.take(row_idx).append_column(
                    "cell", cell_ids
                ).to_batches()

    return rows.mapInArrow(
        route_batches, rows.withColumn("cell", lit(0).cast("long")).schema
    )


def _search_tile(probes: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """Find each query's ``k`` nearest points in the tile that lie within its distance bound."""
    if not len(probes) or not len(points):
        return pa.table({})
    queries = to_matrix(probes["x"])
    x = to_matrix(points["x"])
    query_idx, point_idx = _find_candidate_pairs(
        queries, x, probes["bound"].to_numpy().copy(), k
    )
    differences = queries[query_idx] - x[point_idx]
    distances = np.einsum("ij,ij->i", differences, differences)
    point_ids = points["point_id"].to_numpy()[point_idx]
    order = np.lexsort((point_ids, distances, query_idx))
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k = order[ranks < k]
    query_ids = probes["query_id"].to_numpy()[query_idx[top_k]]
    return pa.table(
        {
            "query_id": query_ids,
            "point_id": point_ids[top_k],
            "sq_distance": distances[top_k],
        }
    )


def _find_candidate_pairs(
    queries: np.ndarray, x: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate (query, point) indices that include every query's nearest neighbors.

    Searches each query's own leaf first, then the other leaves within its distance bound.
    """
    tree = SplitTree(x, POINTS_PER_LEAF)
    points_by_leaf = dict(tree.descend(x))
    tree.set_boxes(
        (leaf, x[idx].min(axis=0), x[idx].max(axis=0))
        for leaf, idx in points_by_leaf.items()
    )
    candidates = []

    def scan_leaf(leaf: int, all_query_idx: np.ndarray) -> None:
        for chunk in slices(len(all_query_idx), QUERIES_PER_MATMUL):
            query_idx = all_query_idx[chunk]
            estimates, error = _estimate_sq_distances(
                queries[query_idx], x[points_by_leaf[leaf]]
            )
            within_bound = ~(estimates.min(axis=1) - error > bounds[query_idx])
            query_idx = query_idx[within_bound]
            estimates = estimates[within_bound]
            error = error[within_bound]
            if estimates.shape[1] >= k:
                kth_distance = np.partition(estimates, k - 1, axis=1)[:, k - 1]
                bounds[query_idx] = np.fmin(bounds[query_idx], kth_distance + error)
            row_idx, col_idx = np.nonzero(
                ~(estimates > (bounds[query_idx] + error)[:, None])
            )
            candidates.append(
                (
                    query_idx[row_idx],
                    points_by_leaf[leaf][col_idx],
                    estimates[row_idx, col_idx] - error[row_idx],
                )
            )

    containing_leaf = np.empty(len(queries), dtype=int)
    for leaf, query_idx in tree.descend(queries):
        containing_leaf[query_idx] = leaf
        scan_leaf(leaf, query_idx)
    for leaf, query_idx in tree.within(queries, bounds):
        scan_leaf(leaf, query_idx[containing_leaf[query_idx] != leaf])
    query_idx, point_idx, lower_bounds = map(np.concatenate, zip(*candidates))
    within_final_bound = ~(lower_bounds > bounds[query_idx])
    return query_idx[within_final_bound], point_idx[within_final_bound]


def _estimate_sq_distances(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return squared distances from one matrix product, and a rounding error bound per row."""
    a, b = a - b[0], b - b[0]
    a_norms = np.einsum("ij,ij->i", a, a)
    b_norms = np.einsum("ij,ij->i", b, b)
    left = np.column_stack([a, a_norms, np.ones(len(a))])
    right = np.vstack([-2 * b.T, np.ones(len(b)), b_norms])
    return left @ right, 1e-12 * (a_norms + b_norms.max())
