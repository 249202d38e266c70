"""Word splitting and n-gram hashing for batches of texts.

Words repeat, so they are dictionary-encoded and each distinct word is processed once per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from hingeline.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    ranges,
    row_numbers,
    unpack_binary,
)

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts represented as dictionary-encoded word sequences.

    Attributes:
        distinct: The distinct words, as bytes.
        codes: The words of all texts in order, as indices into ``distinct``.
        offsets: The start offset of each text in ``codes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> TokenizedTexts:
    """Split each text into words, defined as maximal runs of bytes where ``word_mask`` is true."""
    is_start = word_mask.copy()
    is_start[1:] &= ~word_mask[:-1]
    text_starts = offsets[offsets < len(data)]
    is_start[text_starts] = word_mask[text_starts]
    word_data = data[word_mask]
    words = pack_binary(
        word_data, np.append(np.flatnonzero(is_start[word_mask]), len(word_data))
    )
    words = words.dictionary_encode()
    text_offsets = np.searchsorted(np.flatnonzero(is_start), offsets)
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), text_offsets)


def split_lowercase_words(texts: pa.Array, word_bytes: np.ndarray) -> TokenizedTexts:
    """Lowercase ASCII letters only, then split each text into runs of ``word_bytes``."""
    data, offsets = unpack_binary(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    return split_words(data, offsets, word_bytes[data])


def hash_ngrams(
    words: TokenizedTexts, k: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's ``k``-word n-grams, in order, with per-text offsets.

    With ``keep_short``, a text with 1 to ``k - 1`` words produces a single hash of all its words.
    """
    word_counts = np.diff(words.offsets)
    word_hashes = hash_strings(words.distinct)
    # Pad each text with k zeros so that its last n-grams do not extend into the next text.
    padded = np.zeros(len(words.codes) + k * len(words.offsets), np.uint64)
    padded[np.arange(len(words.codes)) + k * row_numbers(words.offsets)] = word_hashes[
        words.codes
    ]
    hashes = np.zeros(len(padded) - k, np.uint64)
    for step in range(k):
        hashes = mix(hashes, padded[step : step + len(hashes)])
    ngram_counts = np.maximum(word_counts - k + 1, (word_counts > 0) & keep_short)
    starts = words.offsets[:-1] + k * np.arange(len(word_counts))
    return hashes[ranges(starts, ngram_counts)].view(np.int64), lengths_to_offsets(
        ngram_counts
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value in a binary column."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each unsigned 64-bit sequence hash with the next value of its sequence."""
    mixed = hashes ^ values
    for _ in range(2):
        mixed *= GOLDEN_RATIO_64
        mixed ^= mixed >> np.uint64(32)
    return mixed
