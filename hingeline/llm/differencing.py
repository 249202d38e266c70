"""Multiway number partitioning and bin packing with the Karmarkar-Karp differencing method."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

# Minimum segment length, as a fraction of a window, when splitting segments to reduce padding.
MIN_SEGMENT_FRACTION = 1 / 128


class Segment(NamedTuple):
    """A contiguous slice of an item."""

    item: int
    start: int
    length: int


def partition_into_windows(
    lengths: Sequence[int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Balance items across at most ``n_windows``, returning each window's load and item indices.

    Each item starts as a partial partition with one non-empty window. The two partitions with the
    largest spread between maximum and minimum load are merged, pairing the heaviest windows of one
    with the lightest of the other, until one partition remains. Empty windows are not stored, so
    the cost of a merge scales with the number of windows in the smaller partition.
    """
    partitions = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, other_windows = heapq.heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        max_load = max(max_load, other_max_load)
        # Only this many windows per side need merging; the rest pair with empty windows.
        overlap = range(len(windows) + len(other_windows) - n_windows)
        ascending = [heapq.heappop(windows) for _ in overlap]
        descending = reversed([heapq.heappop(other_windows) for _ in overlap])
        for (load, items), (other_load, other_items) in zip(ascending, descending):
            other_windows.append((load + other_load, items + other_items))
            max_load = max(max_load, load + other_load)
        for window in other_windows:
            heapq.heappush(windows, window)
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(
            partitions, (min_load - max_load, partition_id, max_load, windows)
        )
    return partitions[0][3] if partitions else []


def pack_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Segment]]:
    """Split items into segments and pack them into balanced windows of at most ``capacity``.

    Each item first fills as many whole windows as possible. For the remaining segments, the window
    count starts at its lower bound and increases whenever a balanced window overflows. Once the
    padding fraction reaches ``max_padding``, each overflowing window halves its smallest splittable
    segment instead, since small segments help balance the loads. If no segment can be split, the
    window count increases again.
    """
    full, partial = [], []
    for item, length in enumerate(lengths):
        for start in range(0, length, capacity):
            segment = Segment(item, start, min(capacity, length - start))
            (full if segment.length == capacity else partial).append(segment)
    total = sum(segment.length for segment in partial)
    n_windows = math.ceil(total / capacity)
    min_split = max(2, 2 * MIN_SEGMENT_FRACTION * capacity)
    while True:
        windows = partition_into_windows(
            [segment.length for segment in partial], n_windows
        )
        overflowing = [ids for load, ids in windows if load > capacity]
        if not overflowing:
            return [[segment] for segment in full] + [
                [partial[i] for i in ids] for _, ids in windows
            ]
        splittable = (
            [i for i in ids if partial[i].length >= min_split] for ids in overflowing
        )
        to_split = [
            min(ids, key=lambda i: partial[i].length) for ids in splittable if ids
        ]
        if not to_split or n_windows * capacity * (1 - max_padding) < total:
            n_windows += 1 + n_windows // 500
            continue
        for segment_id in to_split:
            item, start, length = partial[segment_id]
            partial[segment_id] = Segment(item, start, length // 2)
            partial.append(Segment(item, start + length // 2, length - length // 2))
