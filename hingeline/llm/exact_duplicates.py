"""Exact deduplication by comparing full byte strings in Patricia tries.

Length and content hash are only used to co-locate texts, so hash collisions cannot cause false
matches. Each input partition first pre-aggregates its duplicates in a trie, so a text is shuffled
at most once per partition. After the shuffle, a second trie resolves each text's canonical id.

Rows are inserted in sorted order of hash and length, which also form the key prefix. When a trie
exceeds its memory budget, the subtrees for earlier prefixes are complete and are flushed to the
task's output.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterable, Iterator
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from hingeline.llm.checkpoints import checkpoint
from hingeline.llm.documents import (
    Columns,
    to_bytes,
    filter_kept_rows,
    map_batches,
    deduplicate_by_id,
    slice_text_batches,
)
from hingeline.llm.radix_trie import RadixTrie, Terminal

TRIE_BYTES = 8 << 20
# Each trie key is prefixed with the length and hash of its text.
PREFIX_FORMAT = ">iq"
PREFIX_BYTES = struct.calcsize(PREFIX_FORMAT)

# Duplicates within an input partition form a partial group, identified by "fold". The group's
# first row holds the text and the aggregates.
PARTIAL_GROUP_SCHEMA = "member long, fold long, length int, hash long, text binary, smallest long, count long"
RESOLVED_GROUP_SCHEMA = (
    "member long, fold long, owner long, group_size long, text_sha256 string"
)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps its
    smallest or largest id, according to ``keep``. Repeated rows are each counted and get the same
    result. Rows with a null id count towards the group size but are never kept. Empty input
    returns no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def apply_id_order(identifier: Column) -> Column:
        """Reverse the id order when keeping the largest, since tries track the minimum id.

        Bitwise NOT is its own inverse, so applying this again restores the original id.
        """
        return bitwise_not(identifier) if keep == "largest" else identifier

    texts = docs.select(
        apply_id_order(col(id_col).cast("long")).alias("member"),
        to_bytes(text_col).alias("text"),
    ).withColumns({"length": F.length("text"), "hash": content_hash("text")})
    # Sort deterministically so that a retried task produces the same partial groups.
    numbered = texts.sortWithinPartitions(
        "hash", "length", "member", "text"
    ).withColumn("row", monotonically_increasing_id())
    partial_groups = _map_rows(
        numbered, _preaggregate_duplicates, PARTIAL_GROUP_SCHEMA, trie_bytes
    )
    shuffled = partial_groups.repartition("length", "hash").sortWithinPartitions(
        "hash", "length"
    )
    resolved = checkpoint(
        _map_rows(shuffled, _resolve_canonical_ids, RESOLVED_GROUP_SCHEMA, trie_bytes),
        "text-owners",
    )

    first_rows = resolved.where("group_size IS NOT NULL")
    duplicates = resolved.where("group_size IS NULL").select("member", "fold")
    members = first_rows.unionByName(
        duplicates.join(first_rows.where("group_size > 1").drop("member"), "fold")
    )
    return members.select(
        apply_id_order(col("member")).alias("doc_id"),
        apply_id_order(col("owner")).alias("keep_id"),
        "group_size",
        coalesce(col("member") == col("owner"), lit(False)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Apply :func:`deduplicate_by_id`, then drop duplicate texts, preserving all columns."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    return filter_kept_rows(
        docs, id_col, exact_duplicates(docs, id_col, text_col, keep)
    )


def content_hash(text_col: str) -> Column:
    """Return the text hash that, together with the length, forms the partition key."""
    return xxhash64(text_col)


def _preaggregate_duplicates(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[list[tuple]]:
    def to_partial_rows(entries: Iterable[tuple[bytes, Terminal]]) -> Iterator[tuple]:
        for key, group in entries:
            length, text_hash = struct.unpack_from(PREFIX_FORMAT, key)
            yield *group.waiting, length, text_hash, key[
                PREFIX_BYTES:
            ], group.smallest, group.count

    trie = RadixTrie()
    for batch in slice_text_batches(batches):
        duplicates = []
        for member, text, length, text_hash, row_id in zip(*batch.to_pydict().values()):
            prefix = struct.pack(PREFIX_FORMAT, length, text_hash)
            group = trie.insert(prefix + text, member)
            if group.waiting:
                # Duplicates skip the second trie, so use the row id as the hash to avoid skew.
                duplicates.append(
                    (member, group.waiting[1], None, row_id, None, None, None)
                )
            else:
                group.waiting = [member, row_id]
        yield duplicates
        if trie.n_bytes > trie_bytes:
            yield list(to_partial_rows(trie.spill(prefix)))
    yield list(to_partial_rows(trie.drain()))


def _resolve_canonical_ids(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[list[tuple]]:
    def to_resolved_rows(entries: Iterable[tuple[bytes, Terminal]]) -> Iterator[tuple]:
        for key, group in entries:
            digest = hashlib.sha256(key[PREFIX_BYTES:]).hexdigest()
            yield from (
                (*row, group.smallest, group.count, digest) for row in group.waiting
            )

    trie, prefix = RadixTrie(), b""
    for batch in slice_text_batches(batches):
        duplicates = []
        for member, group_id, length, text_hash, text, *totals in zip(
            *batch.to_pydict().values()
        ):
            if text is None:
                duplicates.append((member, group_id, None, None, None))
            else:
                prefix = struct.pack(PREFIX_FORMAT, length, text_hash)
                trie.insert(prefix + text, *totals).waiting.append((member, group_id))
        yield duplicates
        if trie.n_bytes > trie_bytes:
            yield list(to_resolved_rows(trie.spill(prefix)))
    yield list(to_resolved_rows(trie.drain()))


def _map_rows(df: DataFrame, step: Callable, schema: str, trie_bytes: int) -> DataFrame:
    names = StructType.fromDDL(schema).names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            dict(zip(names, zip(*rows))) for rows in step(batches, trie_bytes) if rows
        )

    return map_batches(df, process_partition, schema)
