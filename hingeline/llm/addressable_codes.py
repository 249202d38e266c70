"""Directly addressable codes: a variable-length integer encoding with random access.

Each value is split into chunks, least significant first. Level 0 holds the first chunk of every
value, and level 1 the second chunk of those that have one. Each level has a bitmap of continuation
bits. A value's index in the next level is its rank, the number of set bits before it, which is
computed using a rank directory (Brisaboa, Ladra and Navarro, 2013).

The encoded array is a sequence of little-endian 64-bit words::

    number of levels
    for each level:  chunk width, number of chunks
    for each level:  the chunks, packed from the lowest bit, and one padding word;
                     except on the last level, the bitmap padded to blocks of 8 words,
                     and the number of set bits before each block
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from hingeline.llm.arrays import lengths_to_offsets

WORD = np.dtype("<u8")
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS
# Per-value overhead on all but the last level: a continuation bit plus the amortised rank entry.
BITS_PER_FLAG = 1 + 1 / BLOCK_WORDS


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks: np.ndarray
    blocks: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        word_indices, shifts = _locate_chunks(indices, self.width)
        combined = self.chunks[word_indices] >> shifts | self.chunks[
            word_indices + 1
        ] << (64 - shifts)
        return combined & np.uint64((1 << self.width) - 1)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        word_indices, shifts = _locate_chunks(indices, 1)
        return (self.blocks.ravel()[word_indices] >> shifts & 1).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        block_indices, bit_offsets = np.divmod(indices, BLOCK_BITS)
        bits_before = (
            (bit_offsets[:, None] - 64 * np.arange(BLOCK_WORDS))
            .clip(0, 64)
            .astype(np.uint64)
        )
        popcounts = np.bitwise_count(
            self.blocks[block_indices] << (64 - bits_before)
        ).sum(axis=1)
        return (self.directory[block_indices] + popcounts).astype(np.int64)


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimise the encoded size, using dynamic programming."""
    length_counts = np.bincount(np.frexp(values)[1].clip(1), minlength=2)
    max_bits = len(length_counts) - 1
    n_longer = len(values) - np.cumsum(length_counts)
    best: dict[int, tuple[float, list[int]]] = {}
    for start in reversed(range(max_bits)):
        candidates = [(n_longer[start] * (max_bits - start), [max_bits - start])]
        for split, (cost, widths) in best.items():
            candidates.append(
                (
                    n_longer[start] * (split - start + BITS_PER_FLAG) + cost,
                    [split - start, *widths],
                )
            )
        best[start] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray) -> np.ndarray:
    """Encode an array of unsigned 32-bit integers."""
    widths = optimal_chunk_widths(values)
    header, body = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        body.append(_pack_chunks(values & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            values = values >> np.uint32(width)
            has_next = np.pad(values > 0, (0, -len(values) % BLOCK_BITS))
            bitmap = np.packbits(has_next, bitorder="little").view(WORD)
            body += [
                bitmap,
                lengths_to_offsets(np.bitwise_count(bitmap))[:-1:BLOCK_WORDS].astype(
                    WORD
                ),
            ]
            values = values[np.flatnonzero(has_next)]
    return np.concatenate([np.array(header, WORD), *body])


def decode(encoded: np.ndarray) -> np.ndarray:
    """Decode all values, last level first. Sequential decoding needs no rank queries."""
    high_bits = None
    for level in reversed(list(_iter_levels(encoded))):
        values = level.chunks_at(np.arange(level.count)).astype(np.uint32)
        if high_bits is not None:
            has_next = np.unpackbits(
                level.blocks.view(np.uint8), bitorder="little"
            ).view(bool)
            values[np.flatnonzero(has_next)] |= high_bits << np.uint32(level.width)
        high_bits = values
    return high_bits


def values_at(encoded: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Decode only the values at ``indices``. Each lookup reads a few words per level."""
    values = np.zeros(len(indices), np.uint64)
    pending, shift = np.arange(len(indices)), 0
    for level in _iter_levels(encoded):
        values[pending] |= level.chunks_at(indices) << np.uint64(shift)
        if len(level.blocks):
            has_next = level.goes_on(indices)
            pending = pending[has_next]
            indices = level.rank(indices[has_next])
            shift += level.width
    return values.astype(np.uint32)


def _iter_levels(encoded: np.ndarray) -> Iterator[_Level]:
    n_levels = int(encoded[0])
    level_headers, rest = np.split(encoded[1:], [2 * n_levels])
    for level, (width, count) in enumerate(
        level_headers.reshape(-1, 2).tolist(), start=1
    ):
        n_blocks = -(-count // BLOCK_BITS) if level < n_levels else 0
        sizes = [_chunk_words(count, width), n_blocks * BLOCK_WORDS, n_blocks]
        chunks, bitmap, directory, rest = np.split(rest, np.cumsum(sizes))
        yield _Level(width, count, chunks, bitmap.reshape(-1, BLOCK_WORDS), directory)


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    # ``add.at`` is ten times slower on a pickled dtype, and WORD is pickled when sent to executors.
    packed = np.zeros(_chunk_words(len(chunks), width), np.uint64)
    word_indices, shifts = _locate_chunks(np.arange(len(chunks)), width)
    np.add.at(packed, word_indices, chunks << shifts)
    np.add.at(packed[1:], word_indices, chunks >> (64 - shifts))
    return packed.astype(WORD)


def _chunk_words(count: int, width: int) -> int:
    return -(-count * width // 64) + 1


def _locate_chunks(indices: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and the bit offset within that word at which each chunk starts."""
    bit_positions = indices * width
    return bit_positions >> 6, (bit_positions & 63).view(np.uint64)
