"""Batched, non-recursive suffix array construction for short texts (Lyndon grouping; Baier, 2016).

The *Lyndon prefix* of a suffix extends up to the next smaller suffix. Suffixes with different
Lyndon prefixes sort in the order of those prefixes, so it is enough to group suffixes by that
prefix and then sort within each group.

1. Suffixes are initially grouped by their first byte, and groups are processed in descending order.
   A group's prefix is complete by the time it is processed. Each member's previous-smaller pointer
   identifies the suffix whose prefix it extends. Those suffixes move into new groups just above
   their old ones, ordered by the number of members that point to them.
2. Groups are emitted in ascending order. Members share a prefix, so they are sorted by the smaller
   suffixes that follow it, which have already been ranked.

Each suffix is processed once and moves at most one other. Steps are strictly sequential within a
text, so the algorithm is vectorised across texts: each step processes one group from every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hingeline.llm.arrays import ranges, row_numbers, run_offsets


class _GroupingStep(NamedTuple):
    """One completed group per text. A chain is a run of members sharing a previous smaller suffix."""

    starts: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    chains: np.ndarray
    next_smaller: np.ndarray


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions in ``data`` of each text's suffixes, in ascending byte order."""
    # Insert a sentinel that sorts below every byte before each text and after the last one.
    symbols = np.insert(data.astype(np.int16) + 1, offsets, 0)
    sentinels = offsets + np.arange(len(offsets))
    rank = np.full(len(symbols), -1, np.int32)
    for step in reversed(list(_iter_lyndon_groups(symbols, sentinels))):
        members = step.members
        if len(members) > len(step.starts):
            chain_lengths = step.chains[1:] - step.chains[:-1]
            remaining_repeats = step.chains[1:].repeat(chain_lengths) - np.arange(
                len(members)
            )
            next_ranks = rank[step.next_smaller].repeat(chain_lengths)
            major_keys = step.starts.repeat(step.sizes) + remaining_repeats
            members = members[
                (major_keys * (len(rank) + 1) + next_ranks).argsort(kind="stable")
            ]
        rank[members] = ranges(step.starts, step.sizes)
    suffixes = np.empty(len(data), np.int64)
    suffixes[np.delete(rank, sentinels) - row_numbers(offsets) - 1] = np.arange(
        len(data)
    )
    return suffixes


def shares_prefix(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Return whether each entry of ``suffixes`` shares its first ``length`` bytes with the previous.

    Where consecutive positions have consecutive predecessors and matching bytes, the longest common
    prefix (LCP) shrinks by one per position, so only the last position of such a run is compared.
    """
    positions = np.arange(len(data))
    predecessors = np.empty(len(data), np.int64)
    predecessors[suffixes] = np.append(len(data), suffixes[:-1])[: len(data)]
    padded = np.append(data, np.zeros(length + 1, np.uint8))
    in_run = (predecessors[1:] == predecessors[:-1] + 1) & (
        padded[predecessors[:-1]] == data[:-1]
    )
    run_ends = np.append(np.flatnonzero(~in_run), len(data) - 1)[: len(data)]

    lcp = np.zeros(len(run_ends), np.int64)
    active = np.arange(len(run_ends))
    current = run_ends
    previous = predecessors[run_ends]
    for step in range(length):
        matches = np.flatnonzero(padded[step:][current] == padded[step:][previous])
        active = active[matches]
        current = current[matches]
        previous = previous[matches]
        lcp[active] = step + 1
    lcp = np.minimum(lcp, len(data) - np.maximum(run_ends, predecessors[run_ends]))
    match_ends = np.repeat(run_ends + lcp, np.diff(run_ends, prepend=-1))
    return (match_ends - positions >= length)[suffixes]


class _SuffixGroups:
    """Ordered groups of suffixes, each identified by its start index in the suffix array.

    A group's member list is written once, in text order, when the group is created. Stale entries
    are skipped rather than deleted, so all lists together hold at most two entries per suffix.
    """

    def __init__(self, keys: np.ndarray) -> None:
        n = len(keys)
        self.of, self.end, self.ending_at = np.empty((3, n + 1), np.int32)
        self.list_at, self.listed = np.empty((2, n), np.int32)
        self.lists = np.empty(2 * n, np.int32)
        self.used = 0
        sorted_entries = np.sort(keys << 32 | np.arange(n))
        bounds = run_offsets(sorted_entries >> 32)
        self._make(bounds[:-1], sorted_entries & 0xFFFFFFFF, bounds)

    def members(self, starts: np.ndarray) -> np.ndarray:
        """Return the current members of the given groups, in text order."""
        counts = self.listed[starts]
        candidates = self.lists[ranges(self.list_at[starts], counts)].astype(np.intp)
        return candidates[self.of[candidates] == starts.repeat(counts)]

    def promote(self, suffixes: np.ndarray, weights: np.ndarray) -> None:
        """Move suffixes into new groups, one per weight, at the upper end of their current groups."""
        old_groups = self.of[suffixes].astype(np.intp)
        keys = old_groups << 32 | weights
        order = keys.argsort(kind="stable")
        bounds = run_offsets(keys[order])
        old_groups = old_groups[order]
        sources = old_groups[bounds[:-1]]
        starts = self.end[sources] - (
            old_groups.searchsorted(sources, "right") - bounds[:-1]
        )
        first_splits = run_offsets(sources)[:-1]
        first_splits = first_splits[starts[first_splits] > sources[first_splits]]
        self.end[sources[first_splits]] = starts[first_splits]
        self.ending_at[starts[first_splits]] = sources[first_splits]
        self._make(starts, suffixes[order], bounds)

    def _make(
        self, starts: np.ndarray, members: np.ndarray, bounds: np.ndarray
    ) -> None:
        sizes = bounds[1:] - bounds[:-1]
        self.of[members] = starts.repeat(sizes)
        self.end[starts] = starts + sizes
        self.ending_at[starts + sizes] = starts
        self.list_at[starts], self.listed[starts] = self.used + bounds[:-1], sizes
        self.lists[self.used : self.used + len(members)] = members
        self.used += len(members)


def _iter_lyndon_groups(
    symbols: np.ndarray, sentinels: np.ndarray
) -> Iterator[_GroupingStep]:
    """Yield the completed Lyndon groups of every text in descending order.

    Unprocessed suffixes form a linked list in text order. They are all in lower groups than the
    processed ones, so a chain's neighbours in the list are its previous and next smaller suffixes.
    """
    n = len(symbols)
    groups = _SuffixGroups(row_numbers(np.append(sentinels, n)) * 257 + symbols)
    left = np.arange(-1, n - 1, dtype=np.int32)
    right = np.arange(1, n + 1, dtype=np.int32)
    ends = sentinels[1:]
    while len(ends := ends[symbols[ends - 1] > 0]):
        starts = groups.ending_at[ends].astype(np.intp)
        members = groups.members(starts)
        neighbours = left[members].astype(np.intp)
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = neighbours[1:] != members[:-1]
        chains = is_boundary.nonzero()[0]
        previous_smaller = neighbours[chains[:-1]]
        next_smaller = right[members[chains[1:] - 1]]
        right[previous_smaller], left[next_smaller] = next_smaller, previous_smaller
        yield _GroupingStep(starts, ends - starts, members, chains, next_smaller)

        non_sentinel = symbols[previous_smaller] > 0
        groups.promote(
            previous_smaller[non_sentinel], (chains[1:] - chains[:-1])[non_sentinel]
        )
        ends = starts
