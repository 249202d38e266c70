"""Route a block's rows through shallow trees and build histograms for every node of a level.

Trees are stored as *full* binary trees: level ``k`` has ``2 ** k`` nodes, and a leaf routes all its
rows left. Each split is encoded as ``feature * MAX_BINS + cut``, and stored in node order.
"""

from __future__ import annotations

import numpy as np

from hingeline.functions.binned_rows import TALLY_BITS, BinnedRows
from hingeline.functions.matrices import slices
from hingeline.functions.subtrees import MAX_BINS

# No bin exceeds this threshold, so every row goes left.
LEAF_TEST = MAX_BINS - 1
ROWS_PER_CHUNK = 32_768
# The top levels have few enough nodes that a row bitset per node is faster. Each level's bitsets
# list all left children, then all right children; these are the corresponding node ids.
BIT_SET_NODES = [
    np.arange(2**k - 1, 2 ** (k + 1) - 1).reshape([2] * k).T.ravel() for k in range(7)
]


class RowChunk:
    """A chunk of rows that fits in the CPU cache, with one bit per row and candidate split."""

    def __init__(self, rows: BinnedRows) -> None:
        self.rows, (n_features, n_rows) = rows, rows.bins.shape
        self._positions = np.arange(n_rows)
        self._tally_per_draw = rows.positive * (1 << 2 * TALLY_BITS) + (1 << TALLY_BITS)
        thresholds = np.arange(MAX_BINS, dtype=np.uint8)[:, None]
        padded_bins = np.pad(rows.bins, [(0, 0), (0, -n_rows % 64)])
        right_masks = np.array(
            [np.packbits(bins > thresholds, axis=1) for bins in padded_bins]
        )
        self._above = right_masks.view(np.uint64).reshape(n_features * MAX_BINS, -1)

    @classmethod
    def cut_from(cls, rows: BinnedRows) -> list[RowChunk]:
        """Split a block into consecutive row chunks."""
        chunks = slices(len(rows.row), ROWS_PER_CHUNK)
        return [
            cls(BinnedRows(*(array[..., chunk].copy() for array in rows)))
            for chunk in chunks
        ]

    def places(self, splits: np.ndarray) -> np.ndarray:
        """Return each row's node index within the level below ``splits``."""
        depth = len(splits).bit_length()
        node_idx = np.zeros(len(self._positions), np.uint8)
        top_levels = BIT_SET_NODES[:depth]
        bitsets = np.empty((2 ** len(top_levels), self._above.shape[1]), np.uint64)
        bitsets[0] = ~np.uint64(0)
        for nodes in top_levels:
            left = bitsets[: len(nodes)]
            right = bitsets[len(nodes) : 2 * len(nodes)]
            self._above.take(splits.take(nodes), axis=0, out=right, mode="clip")
            right &= left
            left ^= right
            node_idx += node_idx
            node_idx += np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), count=len(node_idx)
            )
        node_idx = node_idx.astype(np.intp)
        for level in range(len(top_levels), depth):
            features, thresholds = np.divmod(
                splits[2**level - 1 : 2 ** (level + 1) - 1], MAX_BINS
            )
            goes_right = self._bins_of(features, node_idx) > thresholds.astype(
                np.uint8
            ).take(node_idx)
            node_idx += node_idx
            node_idx += goes_right
        return node_idx

    def count(
        self,
        tree_idx: int,
        splits: np.ndarray,
        candidate_features: np.ndarray,
        histogram: np.ndarray,
    ) -> None:
        """Add the rows' packed counts to ``histogram``, by node, candidate feature and bin."""
        node_idx = self.places(splits)
        packed_counts = self._tally_per_draw * self.rows.draws(tree_idx)
        packed_counts += 1
        offsets = node_idx * (candidate_features.shape[1] * MAX_BINS)
        flat_idx = np.empty_like(node_idx)
        for slot, features in enumerate(candidate_features.T):
            np.add(offsets, self._bins_of(features, node_idx), out=flat_idx)
            np.add.at(histogram.reshape(-1)[slot * MAX_BINS :], flat_idx, packed_counts)

    def _bins_of(self, features: np.ndarray, node_idx: np.ndarray) -> np.ndarray:
        """Return each row's bin for the feature selected at its node."""
        flat_idx = (features.astype(np.intp) * len(node_idx)).take(node_idx)
        flat_idx += self._positions
        return self.rows.bins.take(flat_idx)


def find_best_splits(histograms: np.ndarray) -> dict[str, np.ndarray]:
    """Find each node's best split from ``histograms`` by block, node, candidate feature and bin.

    Ties go to the first split. Returns the candidate feature index ``slot``, the bin threshold
    ``cut`` and the impurity ``decrease``, plus the row count ``n``, sample weight ``w`` and
    positive sample weight ``p`` of both the node and its left child.
    """
    sums = [
        (histograms >> i * TALLY_BITS & 2**TALLY_BITS - 1).sum(axis=0) for i in range(3)
    ]
    left = np.cumsum(sums, axis=3).reshape(3, histograms.shape[1], -1)
    left_w, left_p = left[1:].astype(float)
    w, p = left_w[:, -1:], left_p[:, -1:]
    # Node weight times Gini impurity decrease, simplified to a single fraction.
    decrease = (
        2 * (left_p * w - p * left_w) ** 2 / np.maximum(w * left_w * (w - left_w), 1)
    )
    node_idx = np.arange(len(decrease))
    best_idx = decrease.argmax(axis=1)
    return {
        "slot": best_idx // MAX_BINS,
        "cut": best_idx % MAX_BINS,
        "decrease": decrease[node_idx, best_idx],
        **dict(zip(["n", "w", "p"], left[:, node_idx, -1])),
        **dict(zip(["left_n", "left_w", "left_p"], left[:, node_idx, best_idx])),
    }
