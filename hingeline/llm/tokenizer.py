"""Tokenise text with a ``tokenizers`` file, caching the token ids of distinct words per worker."""

from __future__ import annotations

import itertools
import os
import string
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from hingeline.llm.arrays import (
    byte_set,
    concatenate_rows,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from hingeline.llm.documents import make_text_udf, to_valid_utf8
from hingeline.llm.words import hash_strings

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY_BYTES = 64 << 20
# About 56 MB per worker.
CHUNK_CACHE_SIZE = 1_000_000
CHUNKS_PER_STRING = 256
STRINGS_PER_CALL = 16

_WHITESPACE = byte_set(b" \t\r\n")
_PUNCTUATION = byte_set(b".,;:!?")
_LETTERS = byte_set(string.ascii_letters.encode())
_VISIBLE_ASCII = byte_set(bytes(range(0x21, 0x7F)))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_WHITESPACE_BYTES = byte_set(b"\xc2\x80\x81\x9a")

Encoder = Callable[[pa.Array], pa.Array]


def resolve_vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of ``file_name`` in ``folder``, falling back to ``TOKENIZER_DIR`` if unset."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, file_name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, failing if it is too large to broadcast. Only the driver needs access."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES:,} bytes")
    with open(path, "rb") as file:
        return file.read()


def load_encoder(
    spark: SparkSession, tokenizer_path: str, special_as_text: bool = False
) -> Encoder:
    """Return an executor-side encoder equivalent to ``encode(text, add_special_tokens=False)``.

    Truncation and padding are disabled. As in ``tokenizers``, a special token's string within a
    text is encoded as that token. With ``special_as_text`` it is encoded as ordinary text, which
    prevents documents from injecting control tokens.
    """
    tokenizer = Tokenizer.from_buffer(read_vocabulary(tokenizer_path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_lengths = (
        _get_token_byte_lengths(tokenizer)
        if _is_plain_byte_level_bpe(tokenizer)
        else None
    )
    broadcast = spark.sparkContext.broadcast((tokenizer, token_lengths, {}))

    def encode(texts: pa.Array) -> pa.Array:
        # Spark already runs one task per core, so the library does not need its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model, lengths, state = broadcast.value
        # This flag is not preserved when the tokenizer is pickled.
        model.encode_special_tokens = special_as_text
        if lengths is not None:
            return ChunkCache.kept_in(state).encode(
                texts, partial(_encode_joined, model, lengths)
            )
        encodings = (
            model.encode(text, add_special_tokens=False) for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(enc.ids, TOKEN_ID_DTYPE).tobytes() for enc in encodings],
            pa.binary(),
        )

    return encode


def encode_text(encoder: Encoder, text: Column | str) -> Column:
    """Encode each text in full as packed token ids. A null or empty text produces no ids."""
    return make_text_udf(encoder, "binary")(to_valid_utf8(text))


def append_end_id(ids: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's token ids and return the flattened values and offsets."""
    values, offsets = unpack_binary(ids, TOKEN_ID_DTYPE)
    return np.insert(values, offsets[1:], end_id), offsets + np.arange(len(offsets))


class ChunkCache:
    """Per-worker cache of token ids by chunk, stored in fixed-size buffers indexed by a hash table.

    Each slot points to the latest chunk that hashed to it, and hits are verified by comparing bytes.
    When the cache is full, the newer half is evicted, since frequent chunks tend to appear early.
    """

    def __init__(self, max_chunks: int = CHUNK_CACHE_SIZE) -> None:
        self._slots = np.zeros(4 * max_chunks, np.int32)
        self._chunks = _ByteStringBuffer(max_chunks, 12)
        self._ids = _ByteStringBuffer(max_chunks, 20)
        self._count = 1

    @classmethod
    def kept_in(cls, worker_state: dict) -> ChunkCache:
        """Get or create the cache in a broadcast dictionary, which a worker reuses across tasks."""
        if not worker_state:
            worker_state["memory"] = cls()
        return worker_state["memory"]

    def encode(self, texts: pa.Array, encode_misses: Encoder) -> pa.Array:
        """Split texts with :func:`find_chunk_offsets` and run the encoder only on cache misses."""
        data, offsets = unpack_binary(texts)
        chunk_offsets = find_chunk_offsets(data, offsets)
        chunks = pack_binary(data, chunk_offsets).dictionary_encode()
        token_ids = self._ids_of(chunks.dictionary, encode_misses).take(chunks.indices)
        return concatenate_rows(token_ids, np.searchsorted(chunk_offsets, offsets))

    def _ids_of(self, distinct: pa.Array, encode_misses: Encoder) -> pa.Array:
        slots = hash_strings(distinct) % np.uint64(len(self._slots))
        entries = self._slots[slots].clip(max=self._count - 1)
        misses = np.flatnonzero(
            pc.not_equal(self._chunks.first(self._count).take(entries), distinct)
        )
        new_chunks = distinct.take(misses)
        new_ids = encode_misses(new_chunks).cast(pa.large_binary())
        ids = pa.concat_arrays([self._ids.first(self._count).take(entries), new_ids])
        self._remember(slots[misses], new_chunks, new_ids)
        indices = np.arange(len(distinct))
        indices[misses] = len(distinct) + np.arange(len(misses))
        return ids.take(indices)

    def _remember(self, slots: np.ndarray, chunks: pa.Array, ids: pa.Array) -> None:
        if self._chunks.put(self._count, chunks) and self._ids.put(self._count, ids):
            self._slots[slots] = self._count + np.arange(len(slots))
            self._count += len(slots)
        else:
            self._count = (self._count + 1) // 2


class _ByteStringBuffer:
    """Preallocated byte string buffer, sized by count and mean length. Entry 0 is always empty."""

    def __init__(self, max_strings: int, mean_bytes: int) -> None:
        self._data = np.zeros(max_strings * mean_bytes, np.uint8)
        self._offsets = np.zeros(max_strings + 1, np.int64)

    def first(self, count: int) -> pa.Array:
        return pack_binary(self._data, self._offsets[: count + 1])

    def put(self, index: int, strings: pa.Array) -> bool:
        """Write ``strings`` starting at ``index`` if they fit, and return whether they did."""
        (data, offsets), start = unpack_binary(strings), self._offsets[index]
        fits = index + len(offsets) <= len(self._offsets) and start + len(data) <= len(
            self._data
        )
        if fits:
            self._data[start : start + len(data)] = data
            self._offsets[index : index + len(offsets)] = start + offsets
        return fits


def find_chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets where a match of the byte-level split pattern ends regardless of context.

    No match crosses from a visible character to whitespace, or from a letter to punctuation, and
    the pattern has no lookbehind, so the chunks between these offsets can be encoded independently.
    """
    is_visible = _VISIBLE_ASCII[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    is_visible[non_ascii] = ~_MULTIBYTE_WHITESPACE_BYTES[data[non_ascii - 1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & _WHITESPACE[data[1:]]
    before_punctuation = np.flatnonzero(_PUNCTUATION[data[1:]])
    is_boundary[before_punctuation + 1] = _LETTERS[data[before_punctuation]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, pre-tokenised only by the split pattern."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = list(tokenizer.get_added_tokens_decoder().values())
    data, offsets = unpack_binary(
        pa.array([token.content for token in added_tokens], pa.string())
    )
    return (
        tokenizer.normalizer is None
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, ByteLevel.alphabet())
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and np.array_equal(find_chunk_offsets(data, offsets), offsets)
    )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return token byte lengths indexed by id. Byte-level tokens use one character per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _encode_joined(
    tokenizer: Tokenizer, token_lengths: np.ndarray, chunks: pa.Array
) -> pa.Array:
    """Encode chunks as a few long strings, concatenating only where the tokenizer splits again."""
    data, bounds = unpack_binary(chunks)
    joined = data.tobytes()
    can_join = np.isin(bounds, find_chunk_offsets(data, bounds[:0]))
    string_offsets = np.union1d(bounds[~can_join], bounds[::CHUNKS_PER_STRING]).tolist()
    strings = (
        joined[start:end].decode() for start, end in itertools.pairwise(string_offsets)
    )
    ids = []
    for batch in itertools.batched(strings, STRINGS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids += encoding.ids
    values = np.array(ids, TOKEN_ID_DTYPE)
    return pack_binary(
        values, np.searchsorted(lengths_to_offsets(token_lengths[values]), bounds)
    )
