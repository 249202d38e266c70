"""Tokenization and features for the secret tagger: token shape, context words and file type.

A token is an alphanumeric sequence, a newline, or any other single symbol. A *run* is a sequence
of adjacent tokens made up only of characters used in keys, such as ``ab_12/Cd``.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hingeline.llm.arrays import (
    byte_set,
    lengths_to_offsets,
    pack_binary,
    row_sums,
    unpack_binary,
)

LOWER, UPPER, DIGIT, WIDE, NOT_HEX = (1 << bit for bit in range(5))
LENGTH_BIN_EDGES = (2, 3, 5, 8, 12, 16, 20, 28, 40)
# Bins for a token's transitions between lowercase, uppercase and digits, excluding upper-to-lower.
SWITCH_BIN_EDGES = (1, 2, 3, 5, 9)
# Bins for the fraction of a text's tokens that are code or config symbols.
CODE_FRACTION_BIN_EDGES = (0.15, 0.3)

N_CLASSES = 32 + 128
N_SIZES = (len(LENGTH_BIN_EDGES) + 1) * (len(SWITCH_BIN_EDGES) + 1)
N_FILE_KINDS = 2 * (len(CODE_FRACTION_BIN_EDGES) + 1)
CLASS_NEIGHBOURS = (-2, -1, 1, 2)
WORD_NEIGHBOURS = (-4, -3, -2, -1, 0, 1)

_BYTE_CLASSES = (
    LOWER * byte_set(string.ascii_lowercase.encode())
    + UPPER * byte_set(string.ascii_uppercase.encode())
    + DIGIT * byte_set(string.digits.encode())
    + WIDE * (np.arange(256) >= 0x80)
).astype(np.uint8)
_NOT_HEX = (NOT_HEX * ~byte_set(string.hexdigits.encode())).astype(np.uint8)
_WORD_BYTES = _BYTE_CLASSES > 0
_VISIBLE_BYTES = ~byte_set(b" \t\r\v\f")
_KEY_BYTES = byte_set((string.ascii_letters + string.digits + "+/_.=-").encode())
_CODE_SYMBOL_BYTES = byte_set(b"=:;_{}[]()<>\"'/")


@dataclass(frozen=True)
class Tokens:
    """Tokens of a batch of texts: byte ranges, indices into ``distinct``, and per-text offsets."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray

    def lower_case(self) -> pa.Array:
        """Return the distinct tokens as ASCII-lowercased strings."""
        return pc.ascii_lower(self.distinct.cast(pa.large_string()))


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize a batch of texts. Byte offsets are relative to the start of the first text."""
    data, offsets = unpack_binary(texts)
    in_word = _WORD_BYTES[data]
    is_visible = _VISIBLE_BYTES[data]
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_word[:-1] & in_word[1:]
    continues_token[offsets] = False
    starts = np.flatnonzero(is_visible & ~continues_token[:-1])
    ends = np.flatnonzero(is_visible & ~continues_token[1:]) + 1
    encoded = pack_binary(
        data[is_visible], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    return Tokens(
        starts, ends, codes, encoded.dictionary, np.searchsorted(starts, offsets)
    )


def template_sizes(n_words: int) -> list[int]:
    """Return the cardinality of each feature template in :func:`token_features`."""
    base_sizes = [
        N_CLASSES * N_SIZES,
        N_SIZES,
        N_CLASSES * 4,
        N_SIZES * 4,
        N_CLASSES * N_FILE_KINDS,
    ]
    return (
        base_sizes
        + [N_CLASSES] * len(CLASS_NEIGHBOURS)
        + [n_words + 1] * len(WORD_NEIGHBOURS)
    )


def token_features(
    texts: pa.Array, tokens: Tokens, vocabulary: Sequence[str]
) -> Iterator[np.ndarray]:
    """Yield per-token values for each feature template. Out-of-vocabulary words share one id."""
    data, offsets = unpack_binary(tokens.distinct)
    byte_classes = _BYTE_CLASSES[data]
    starts = offsets[:-1]
    codes = tokens.codes
    is_word = _WORD_BYTES[data[starts]]
    class_flags = np.bitwise_or.reduceat(byte_classes | _NOT_HEX[data], starts)
    classes = np.where(is_word, class_flags, 32 + data[starts].astype(np.intp))[codes]
    switches = np.append(False, byte_classes[1:] != byte_classes[:-1])[: len(data)]
    switches[1:] &= (byte_classes[:-1] != UPPER) | (byte_classes[1:] != LOWER)
    switches[1:] &= (byte_classes[:-1] != WIDE) & (byte_classes[1:] != WIDE)
    switches[starts] = False
    n_switches = row_sums(switches, offsets)
    sizes = _size_class(np.diff(offsets), n_switches)[codes]
    yield classes * N_SIZES + sizes
    yield sizes

    is_adjacent = np.zeros(len(codes) + 1, bool)
    is_adjacent[1:-1] = tokens.starts[1:] == tokens.ends[:-1]
    is_adjacent[tokens.offsets] = False
    yield classes * 4 + 2 * is_adjacent[:-1] + is_adjacent[1:]

    in_key = _KEY_BYTES[data[starts]][codes]
    is_adjacent[1:-1] &= in_key[:-1] & in_key[1:]
    run_bounds = np.flatnonzero(~is_adjacent)
    run_lengths = tokens.ends[run_bounds[1:] - 1] - tokens.starts[run_bounds[:-1]]
    run_sizes = _size_class(run_lengths, row_sums(n_switches[codes], run_bounds))
    yield np.repeat(run_sizes, np.diff(run_bounds)) * 4 + 2 * is_adjacent[
        :-1
    ] + is_adjacent[1:]

    n_tokens = np.diff(tokens.offsets)
    code_fractions = row_sums(
        _CODE_SYMBOL_BYTES[data[starts]][codes], tokens.offsets
    ) / n_tokens.clip(1)
    has_key_block = pc.match_substring_regex(texts, "PRIVATE KEY").to_numpy(
        zero_copy_only=False
    )
    file_kinds = (
        2 * np.digitize(code_fractions, CODE_FRACTION_BIN_EDGES) + has_key_block
    )
    yield classes * N_FILE_KINDS + np.repeat(file_kinds, n_tokens)

    yield from (
        _neighbour_values(classes, tokens.offsets, distance)
        for distance in CLASS_NEIGHBOURS
    )
    vocab_indices = pc.index_in(
        tokens.lower_case(), pa.array(vocabulary, pa.large_string())
    )
    word_ids = (vocab_indices.fill_null(-1).to_numpy().astype(np.intp) + 1)[codes]
    yield from (
        _neighbour_values(word_ids, tokens.offsets, distance)
        for distance in WORD_NEIGHBOURS
    )


def _size_class(lengths: np.ndarray, n_switches: np.ndarray) -> np.ndarray:
    def bucketize(values: np.ndarray, bin_edges: Sequence[int]) -> np.ndarray:
        return np.digitize(np.arange(bin_edges[-1] + 1), bin_edges).take(
            values, mode="clip"
        )

    length_bins = bucketize(lengths, LENGTH_BIN_EDGES)
    return length_bins * (len(SWITCH_BIN_EDGES) + 1) + bucketize(
        n_switches, SWITCH_BIN_EDGES
    )


def _neighbour_values(
    values: np.ndarray, offsets: np.ndarray, distance: int
) -> np.ndarray:
    """Return the value ``distance`` tokens ahead of each token, or 0 if outside its text."""
    shifted = np.roll(values, -distance)
    edge_indices = (
        offsets[:, None] + np.arange(min(0, -distance), max(0, -distance))
    ).ravel()
    shifted[edge_indices[(edge_indices >= 0) & (edge_indices < len(values))]] = 0
    return shifted
