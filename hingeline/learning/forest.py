"""Shallow random forests of Gini trees, grown level by level and stored as node tables.

The binned rows and their bootstrap counts are materialized once, in compact blocks. Each level
takes one scan of the blocks for all trees, a histogram aggregation, and a window that selects the
best splits.

For a given seed, the trees match MLlib's ``RandomForestRegressor`` on 0/1 labels, provided MLlib
splits each level in one pass. The label variance is half the Gini impurity, so these are Gini
trees. MLlib itself caches several objects per row and routes every row through every tree,
including out-of-bag rows.

The whole forest is held in driver memory. For deep trees on large tables, use
:mod:`hingeline.learning.deep_forest`.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, monotonically_increasing_id

from hingeline.functions.hashing import DEFAULT_SEED
from hingeline.functions.matrices import to_matrix
from hingeline.functions.subtrees import features_per_node
from hingeline.learning.forest_samples import (
    FeatureSampler,
    Node,
    bootstrap_sample,
    estimate_bin_edges,
)
from hingeline.operators.ordering import add_window_running_totals, top_per_group
from hingeline.operators.sampling import cached_in_repeatable_order
from hingeline.scoring.forest import ForestSize
from hingeline.session import limit_batches_by_rows
from hingeline.sources.tables import create_local_dataframe
from hingeline.sources.workspace import materialize

# A power of two, so that no block of monotonically increasing ids spans two partitions.
ROWS_PER_BLOCK = 65_536
HISTOGRAMS_PER_PASS = 32_768

NODE_KEYS = ["tree_no", "node_no"]
NODE_SCHEMA = (
    "tree_no int, node_no int, feature_no int, threshold double, left_no int, right_no int, "
    "positive_share double, gini_decrease double"
)


def fit_forest(
    points_df: DataFrame, size: ForestSize, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit Gini trees on bootstrap samples, with ``sqrt(n_features)`` candidate features per node.

    Returns a node table without the ``model`` column (see :mod:`hingeline.scoring.forest`), where
    node ``i`` has children ``2i + 1`` and ``2i + 2``. The extra ``gini_decrease`` column holds each
    split's impurity decrease times its node's bootstrap row count. The result depends only on the
    rows and the seed, not on how the rows are stored or partitioned.
    """
    size.require_growable()
    size = ForestSize(*map(int, size))
    if points_df.isEmpty():
        raise ValueError("cannot grow a forest on an empty training table")
    with cached_in_repeatable_order(points_df.select("x", "y"), seed) as ordered_df:
        train_df = ordered_df.select(
            F.col("x").cast("array<double>"), (F.col("y") > 0).alias("positive")
        )
        bin_edges = estimate_bin_edges(
            train_df, train_df.select(F.size("x")).first()[0], seed
        )
        blocks_df = _build_binned_blocks(train_df, bin_edges, size.trees, seed)
    return create_local_dataframe(
        points_df.sparkSession,
        _grow_trees(blocks_df, bin_edges, size, seed),
        NODE_SCHEMA,
    )


def feature_importances(nodes_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Rank features by mean decrease in impurity, normalised per tree.

    Returns ``(feature, importance, place)``, most important first.
    """
    decrease = F.col("gini_decrease")
    importances_df = (
        nodes_df.where(decrease > 0)
        .withColumn(
            "share", decrease / F.sum(decrease).over(Window.partitionBy("tree_no"))
        )
        .groupBy("feature_no")
        .agg(F.sum("share"))
    )
    importances = {
        feature_names[feature_no - 1]: value
        for feature_no, value in importances_df.collect()
    }
    total = math.fsum(importances.values()) or 1.0
    ranking = sorted(
        feature_names, key=lambda name: -importances.get(name, 0.0) / total
    )
    rows = [
        (name, importances.get(name, 0.0) / total, rank)
        for rank, name in enumerate(ranking, 1)
    ]
    return create_local_dataframe(
        nodes_df.sparkSession, rows, "feature string, importance double, place int"
    )


def _build_binned_blocks(
    df: DataFrame, bin_edges: list[list[float]], n_trees: int, seed: int
) -> DataFrame:
    """Pack rows into blocks of per-feature ``codes`` and compressed per-tree bootstrap counts.

    A code is one byte: twice the row's bin index, plus one if its label is positive. Each
    (row, tree) pair has an id, ``ticket``, and ``draws`` counts how often that id was sampled.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, chunks in _group_batches_by_block(batches, ROWS_PER_BLOCK):
            codes = np.hstack(
                [_encode_bins_and_labels(chunk, bin_edges) for chunk in chunks]
            )
            yield pa.record_batch({"block": [block_id], "codes": [codes.tobytes()]})

    def count_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, chunks in _group_batches_by_block(
            batches, ROWS_PER_BLOCK * n_trees
        ):
            counts = np.zeros(ROWS_PER_BLOCK * n_trees, np.uint8)
            for chunk in chunks:
                offsets = chunk["ticket"].to_numpy() - block_id * len(counts)
                counts[offsets[0] : offsets[-1] + 1] += np.bincount(
                    offsets - offsets[0]
                ).astype("u1")
            compressed = pa.compress(
                counts.reshape(-1, n_trees).T.tobytes(), "zstd", asbytes=True
            )
            yield pa.record_batch({"block": [block_id], "draws": [compressed]})

    indexed_df = df.select(monotonically_increasing_id().alias("row"), "*")
    row_tree_df = indexed_df.selectExpr(
        "row", f"explode(sequence(0, {n_trees - 1})) AS tree"
    )
    sampled_df = bootstrap_sample(
        row_tree_df.selectExpr(f"row * {n_trees} + tree AS ticket"), seed
    )
    n_partitions = df.rdd.getNumPartitions()
    codes_df = indexed_df.mapInArrow(
        encode_blocks, "block long, codes binary"
    ).repartition(n_partitions, "block")
    counts_df = sampled_df.mapInArrow(
        count_samples, "block long, draws binary"
    ).repartition(n_partitions, "block")
    with limit_batches_by_rows(df.sparkSession):
        return materialize(
            codes_df.join(counts_df.hint("merge"), "block").drop("block"),
            "drawn-blocks",
        )


def _group_batches_by_block(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Split and group batches by ``first_column // block_size``. That column must be ascending."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            while len(batch):
                end = (
                    batch[0]
                    .to_numpy()
                    .searchsorted((get_block_id(batch) + 1) * block_size)
                )
                yield batch[:end]
                batch = batch[end:]

    def get_block_id(chunk: pa.RecordBatch) -> int:
        return chunk[0][0].as_py() // block_size

    return itertools.groupby(split_batches(), get_block_id)


def _encode_bins_and_labels(
    batch: pa.RecordBatch, bin_edges: list[list[float]]
) -> np.ndarray:
    x = to_matrix(batch["x"])
    is_positive = batch["positive"]
    if (
        x.shape[1] != len(bin_edges)
        or not np.isfinite(x).all()
        or is_positive.null_count
    ):
        raise ValueError(
            "every point needs a label and the same number of finite features"
        )
    bins = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, x.T)],
        np.uint8,
    )
    return 2 * bins + is_positive.to_numpy(zero_copy_only=False)


def _grow_trees(
    blocks_df: DataFrame, bin_edges: list[list[float]], size: ForestSize, seed: int
) -> Iterator[tuple]:
    """Grow all trees breadth-first and return the rows of the node table."""
    sampler = FeatureSampler(blocks_df.sparkSession, len(bin_edges), seed)
    nodes_per_pass = max(HISTOGRAMS_PER_PASS // features_per_node(len(bin_edges)), 1)
    frontier = roots = [(tree_no, 0) for tree_no in range(1, size.trees + 1)]
    splits = {}
    positive_rates = dict.fromkeys(roots, 0.0)
    while frontier:
        candidate_features = sorted(sampler.of_next_level(frontier).items())
        frontier = []
        for node_batch in itertools.batched(candidate_features, nodes_per_pass):
            histograms_df = _compute_histograms(
                blocks_df, bin_edges, size.trees, splits, dict(node_batch)
            )
            for best_split in _find_best_splits(histograms_df).collect():
                node = best_split.tree_no, best_split.node_no
                positive_rates[node] = best_split.whole.p / best_split.whole.w
                if best_split.gain > 0:
                    splits[node] = best_split
                    for child, counts in zip(
                        _get_children(node), (best_split.left, best_split.right)
                    ):
                        positive_rates[child] = counts.p / counts.w
                        if 0 < counts.p < counts.w and child[1] < 2**size.depth - 1:
                            frontier.append(child)

    def flatten_subtree(node: Node) -> list[tuple]:
        if split := splits.get(node):
            left, right = _get_children(node)
            descendants = flatten_subtree(left) + flatten_subtree(right)
            # Prune sibling leaves with equal positive rates: their gain is only rounding error.
            if len(descendants) > 2 or positive_rates[left] != positive_rates[right]:
                split_rule = split.feature + 1, bin_edges[split.feature][split.cut]
                decrease = 2 * split.gain * split.whole.w
                return [
                    (
                        *node,
                        *split_rule,
                        left[1],
                        right[1],
                        positive_rates[node],
                        decrease,
                    ),
                    *descendants,
                ]
        return [(*node, None, None, None, None, positive_rates[node], 0.0)]

    return itertools.chain.from_iterable(map(flatten_subtree, roots))


def _compute_histograms(
    blocks_df: DataFrame,
    bin_edges: list[list[float]],
    n_trees: int,
    splits: Mapping[Node, Row],
    candidate_features: Mapping[Node, list[int]],
) -> DataFrame:
    """Count all samples (``w``) and positives (``p``) per node, candidate feature and non-empty bin."""
    n_features = len(bin_edges)
    n_bins = max(map(len, bin_edges)) + 1
    split_rules = {
        node: (split.feature, 2 * split.cut + 1) for node, split in splits.items()
    }
    nodes = np.array(list(candidate_features))
    features = np.array(list(candidate_features.values()))
    group_keys = [*NODE_KEYS, "slot", "feature", "cut"]

    def route_rows(
        node: Node, row_idx: np.ndarray, codes: np.ndarray
    ) -> Iterator[tuple]:
        if node in candidate_features:
            yield node, row_idx
        elif node in split_rules and len(row_idx):
            (feature, max_left_code), (left, right) = split_rules[node], _get_children(
                node
            )
            goes_left = codes[feature].take(row_idx) <= max_left_code
            yield from route_rows(left, row_idx.compress(goes_left), codes)
            yield from route_rows(right, row_idx.compress(~goes_left), codes)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = np.zeros((*features.shape, 2 * n_bins))
        histograms_by_node = dict(zip(candidate_features, histograms))
        for codes_blob, counts_blob in (
            pair for batch in batches for pair in zip(batch["codes"], batch["draws"])
        ):
            codes = np.frombuffer(codes_blob.as_buffer(), np.uint8).reshape(
                n_features, -1
            )
            counts_buffer = pa.decompress(
                counts_blob.as_buffer(), n_trees * ROWS_PER_BLOCK, "zstd"
            )
            for tree_no, counts in enumerate(
                np.frombuffer(counts_buffer, np.uint8).reshape(n_trees, -1), 1
            ):
                for node, row_idx in route_rows(
                    (tree_no, 0), np.flatnonzero(counts > 0), codes
                ):
                    weights = counts.take(row_idx).astype(float)
                    for histogram, feature in zip(
                        histograms_by_node[node], candidate_features[node]
                    ):
                        histogram += np.bincount(
                            codes[feature].take(row_idx), weights, 2 * n_bins
                        )
        w = histograms[..., 0::2] + histograms[..., 1::2]
        p = histograms[..., 1::2]
        non_empty = node_idx, slot, bin_idx = np.nonzero(w)
        columns = [
            *nodes[node_idx].T,
            slot,
            features[node_idx, slot],
            bin_idx,
            w[non_empty],
            p[non_empty],
        ]
        yield pa.record_batch(columns, [*group_keys, "w", "p"])

    schema = ", ".join(f"{name} long" for name in group_keys) + ", w double, p double"
    partials_df = blocks_df.mapInArrow(aggregate_partition, schema).repartition(
        *NODE_KEYS
    )
    return partials_df.groupBy(*group_keys).agg(
        F.sum("w").alias("w"), F.sum("p").alias("p")
    )


def _find_best_splits(histograms_df: DataFrame) -> DataFrame:
    """Return each node's split with the largest variance reduction (``gain``) and its child counts.

    Ties go to the first candidate feature, then the lowest bin.
    """
    cumulative_df = add_window_running_totals(
        histograms_df, [*NODE_KEYS, "slot"], asc("cut"), ["w", "p"]
    )
    candidates_df = cumulative_df.selectExpr(
        *NODE_KEYS,
        "slot",
        "feature",
        "cut",
        "struct(w_total AS w, p_total AS p) AS whole",
        "struct(w_so_far AS w, p_so_far AS p) AS `left`",
        "struct(w_total - w_so_far AS w, p_total - p_so_far AS p) AS `right`",
    )
    parent_impurity, left_impurity, right_impurity = (
        f"{col}.w / whole.w * (({col}.p - {col}.p * {col}.p / {col}.w) / {col}.w)"
        for col in ("whole", "`left`", "`right`")
    )
    gains_df = candidates_df.withColumn(
        "gain",
        expr(
            f"if(`right`.w > 0, {parent_impurity} - {left_impurity} - {right_impurity}, 0)"
        ),
    )
    return top_per_group(gains_df, NODE_KEYS, [desc("gain"), "slot", "cut"], 1)


def _get_children(node: Node) -> tuple[Node, Node]:
    tree_no, node_no = node
    return (tree_no, 2 * node_no + 1), (tree_no, 2 * node_no + 2)
