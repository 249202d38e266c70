"""Select anchors: short substrings that identical byte windows are guaranteed to share.

A window's anchor starts at its minimizer, the candidate position with the lowest 8-byte n-gram
hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). Selection depends only on the window's
bytes, so identical windows have identical anchors, and adjacent windows usually share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hingeline.llm.arrays import ranges, row_sums, run_offsets
from hingeline.llm.words import GOLDEN_RATIO_64, mix

NGRAM_BYTES = 8
# Hash windows in fixed-size chunks so memory usage does not grow with text length.
WINDOWS_PER_CHUNK = 1 << 16
MAX_RUN_WINDOWS = 1024


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a text that share the same anchor hash, ``key``.

    Each run starts at byte offset ``first`` in text ``row`` and spans ``length`` bytes.
    ``n_anchors`` exceeds 1 only in periodic text, where a run may contain duplicate windows.
    """

    row: np.ndarray
    first: np.ndarray
    length: np.ndarray
    key: np.ndarray
    n_anchors: np.ndarray


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_size: int
) -> Iterator[AnchorRuns]:
    """Group each text's sliding windows into runs by anchor hash.

    Every window belongs to exactly one run. ``window`` and ``anchor_size`` are lengths in bytes.
    """
    for chunk_start in range(0, len(data) - window + 1, WINDOWS_PER_CHUNK):
        chunk = data[chunk_start : chunk_start + WINDOWS_PER_CHUNK + window - 1]
        starts = (offsets[:-1] - chunk_start).clip(0)
        counts = (
            (offsets[1:] - chunk_start - window + 1).clip(max=WINDOWS_PER_CHUNK)
            - starts
        ).clip(0)
        window_starts = ranges(starts, counts)
        ngrams = np.ndarray(len(chunk) - NGRAM_BYTES + 1, "<u8", chunk, strides=(1,))
        minimizers = _minimizer_positions(ngrams, window - anchor_size + 1)[
            window_starts
        ]

        bounds = run_offsets(minimizers)
        run_starts = chunk_start + window_starts[bounds[:-1]]
        positions = minimizers[bounds[:-1]]
        keys = np.zeros(len(positions), np.uint64)
        for step in (
            *range(0, anchor_size - NGRAM_BYTES, NGRAM_BYTES),
            anchor_size - NGRAM_BYTES,
        ):
            keys = mix(keys, ngrams[positions + step])
        rows = np.searchsorted(offsets, run_starts, "right") - 1
        run_starts -= offsets[rows]

        merged_bounds = run_offsets(rows, keys, run_starts // MAX_RUN_WINDOWS)
        idx = merged_bounds[:-1]
        lengths = row_sums(np.diff(bounds), merged_bounds) + window - 1
        yield AnchorRuns(
            rows[idx],
            run_starts[idx],
            lengths,
            keys[idx].view(np.int64),
            np.diff(merged_bounds),
        )


def _minimizer_positions(ngrams: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost minimum-hash position in each sliding window of ``width`` n-grams."""
    minima = (ngrams * GOLDEN_RATIO_64).view(np.int64) >> 32 << 32 | np.arange(
        len(ngrams)
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima & 0xFFFFFFFF
