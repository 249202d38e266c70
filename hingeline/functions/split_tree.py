"""A k-d tree that partitions feature space for point lookups and radius queries."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np

# A leaf id and the indices of the points that fall in the leaf or whose search radius overlaps it.
LeafRows = tuple[int, np.ndarray]


class SplitTree:
    """A k-d tree that splits at the mean of the highest-variance feature, down to ``leaf_size``."""

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        # Internal node -> (feature, threshold, left child). The right child is left + 1.
        self._splits: dict[int, tuple[int, float, int]] = {}
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) <= leaf_size:
                continue
            feature = int((node_points - node_points[0]).var(axis=0).argmax())
            threshold = float(node_points[:, feature].mean())
            goes_left = node_points[:, feature] <= threshold
            if goes_left.any() and not goes_left.all():
                left = 2 * len(self._splits) + 1
                self._splits[node] = (feature, threshold, left)
                stack += [
                    (left, node_points[goes_left]),
                    (left + 1, node_points[~goes_left]),
                ]
        self._boxes: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @property
    def n_leaves(self) -> int:
        return len(self._splits) + 1

    def dumps(self) -> str:
        """Serialize the splits to JSON for storage in a table."""
        return json.dumps(list(self._splits.items()))

    @classmethod
    def loads(cls, splits_json: str, width: int) -> SplitTree:
        """Deserialize :meth:`dumps` output. Bounding boxes span the full region between splits."""
        tree = cls(np.empty((0, width)), leaf_size=1)
        tree._splits = dict(json.loads(splits_json))
        tree._boxes[0] = np.full(width, -np.inf), np.full(width, np.inf)
        for node, (feature, threshold, left) in tree._splits.items():
            (low, high), is_split_feature = (
                tree._boxes[node],
                np.arange(width) == feature,
            )
            tree._boxes[left] = low, np.where(is_split_feature, threshold, high)
            tree._boxes[left + 1] = np.where(is_split_feature, threshold, low), high
        return tree

    def descend(self, points: np.ndarray) -> Iterator[LeafRows]:
        """Route points to their leaves, yielding each non-empty leaf with its point indices."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) and node in self._splits:
                feature, threshold, left = self._splits[node]
                goes_left = points[indices, feature] <= threshold
                stack += [(left, indices[goes_left]), (left + 1, indices[~goes_left])]
            elif len(indices):
                yield node, indices

    def set_boxes(
        self, leaf_boxes: Iterable[tuple[int, np.ndarray, np.ndarray]]
    ) -> None:
        """Set the bounding box of each non-empty leaf and propagate the bounds to its ancestors."""
        self._boxes = {leaf: (low, high) for leaf, low, high in leaf_boxes}
        for node, (_, _, left) in reversed(self._splits.items()):
            if boxes := [
                self._boxes[child] for child in (left, left + 1) if child in self._boxes
            ]:
                lows, highs = zip(*boxes)
                self._boxes[node] = (np.min(lows, axis=0), np.max(highs, axis=0))

    def within(self, points: np.ndarray, sq_radii: np.ndarray) -> Iterator[LeafRows]:
        """Yield each leaf whose bounding box overlaps a search radius, with the point indices.

        The caller may shrink ``sq_radii`` during iteration.
        """
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node not in self._boxes:
                continue
            deltas = points[indices]
            deltas -= deltas.clip(*self._boxes[node])
            indices = indices[
                np.einsum("ij,ij->i", deltas, deltas) * (1 - 1e-12) <= sq_radii[indices]
            ]
            if len(indices) and node in self._splits:
                left = self._splits[node][2]
                stack += [(left, indices), (left + 1, indices)]
            elif len(indices):
                yield node, indices
