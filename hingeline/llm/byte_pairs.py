"""Byte-level BPE encoding and decoding from a rank file, using a segment tree to order merges.

Both are column functions, so a corpus is encoded within its input partitions, without a shuffle.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from hingeline.llm.arrays import concatenate_rows, unpack_binary
from hingeline.llm.documents import Columns, make_text_udf, to_valid_utf8
from hingeline.llm.tokenizer import TOKEN_ID_DTYPE, ChunkCache, read_vocabulary

# Pre-tokenization pattern used by public byte-level vocabularies: contractions, words, numbers,
# other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_RANK = 1 << 22
NO_PAIR_RANK = MAX_RANK + 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in read_vocabulary(path).splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """Byte-level BPE codec that uses each token's rank in ``ranks`` as its id.

    Special tokens are treated as ordinary text. The split ``pattern`` must not contain capturing
    groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if len(set(ranks.values())) < len(ranks) or max(ranks.values()) > MAX_RANK:
            raise ValueError(f"ranks must be distinct and at most {MAX_RANK:,}")
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._pattern = pattern
        self._ranks = spark.sparkContext.broadcast((dict(ranks), {}))
        self._tokens = spark.sparkContext.broadcast(tokens)

    def encode(self, text: Column | str) -> Column:
        """Split each text by the pattern and encode it. Null or empty text yields no token ids."""
        return make_text_udf(self._encode_texts, "binary")(to_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null yields no bytes, and an unknown id raises an error."""
        return make_text_udf(self._decode_ids, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one UDF, returning a struct of ``ids`` and ``decoded`` bytes."""

        def encode_and_decode(texts: pa.Array) -> Columns:
            ids = self._encode_texts(texts)
            return {"ids": ids, "decoded": self._decode_ids(ids)}

        return make_text_udf(encode_and_decode, "ids binary, decoded binary")(
            to_valid_utf8(text)
        )

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        ranks, state = self._ranks.value
        find_matches = regex.compile(self._pattern).findall

        def encode_chunk(chunk: str) -> bytes:
            ids = []
            for match in find_matches(chunk):
                ids += merge_pairs(match.encode(), ranks)
            return struct.pack(f"<{len(ids)}I", *ids)

        def encode_batch(chunks: pa.Array) -> pa.Array:
            strings = chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False)
            return pa.array(map(encode_chunk, strings), pa.large_binary())

        if self._pattern != SPLIT_PATTERN:
            return encode_batch(texts)
        return ChunkCache.kept_in(state).encode(texts, encode_batch)

    def _decode_ids(self, encoded: pa.Array) -> pa.Array:
        ids, offsets = unpack_binary(encoded, TOKEN_ID_DTYPE)
        vocabulary = self._tokens.value
        tokens = vocabulary.take(pa.array(ids, mask=ids >= len(vocabulary)))
        if tokens.null_count:
            unknown_id = ids[np.flatnonzero(tokens.is_null())[0]]
            raise ValueError(f"id {unknown_id} is not in the vocabulary")
        return concatenate_rows(tokens, offsets)


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode ``piece`` by merging the leftmost lowest-rank pair until no ranked pair remains.

    Leaf ``i`` of a segment tree holds ``rank * n + i`` for the pair starting at byte ``i``. Each
    internal node holds the minimum of its children, so the root identifies the next merge. A merge
    updates three leaves: those of the two merged tokens and that of the preceding token. Encoding
    ``n`` bytes therefore takes ``O(n log n)`` steps.
    """
    if piece in ranks:
        return [ranks[piece]] if piece else []
    n, get_rank = len(piece), ranks.get
    sentinel = NO_PAIR_RANK * n
    leaves = [get_rank(piece[i : i + 2], NO_PAIR_RANK) * n + i for i in range(n - 1)]
    tree = [sentinel] * n + leaves + [sentinel, sentinel]
    for node in range(n - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    next_pos = list(range(1, n + 2))
    prev_pos = list(range(-1, n))

    def update_leaf(position: int, value: int) -> None:
        node = n + position
        while node and tree[node] != value:
            tree[node] = value
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1

    while tree[1] < sentinel:
        start = tree[1] % n
        right_start = next_pos[start]
        prev_start = prev_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        update_leaf(right_start, sentinel)
        if prev_start >= 0:
            update_leaf(
                prev_start,
                get_rank(piece[prev_start:end], NO_PAIR_RANK) * n + prev_start,
            )
        new_rank = (
            get_rank(piece[start : next_pos[end]], NO_PAIR_RANK)
            if end < n
            else NO_PAIR_RANK
        )
        update_leaf(start, new_rank * n + start)

    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids
