"""Pack documents into training sequences of nearly equal length, with little padding.

Documents are hash-partitioned by id into *pools* of a few megabytes. Each pool is tokenised and
balanced by multiway differencing within one task, so texts are shuffled once and token ids are
never shuffled. Pool size is independent of corpus size, source skew and duplicates, and each
sequence mixes documents from across the corpus.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    reduce,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from hingeline.llm.arrays import lengths_to_offsets, pack_binary, row_numbers
from hingeline.llm.differencing import pack_windows
from hingeline.llm.documents import (
    select_texts_by_id,
    to_valid_utf8,
    slice_text_batches,
)
from hingeline.llm.tokenizer import TOKEN_ID_DTYPE, Encoder, append_end_id
from hingeline.operators.distribution import repartition_by_keys

SEQUENCE_TOKENS = 2048
POOL_BYTES = 4 << 20
# Per-document overhead added to the text size, so pools of tiny documents also stay bounded.
DOCUMENT_BYTES = 256
SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long"
)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    max_padding: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenise each text, append ``eos_id`` and assign each token to exactly one sequence segment.

    Returns one row per segment: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` (token offset in the sequence, whose
    segments are contiguous). A document is split only if it exceeds ``capacity`` or to keep the
    padding fraction near ``max_padding``.

    A null or empty text yields one segment containing only ``eos_id``, and empty input produces no
    rows. Null and duplicate ids are handled by :func:`~hingeline.llm.documents.deduplicate_by_id`.
    Ties are broken by document id, so the result is independent of input partitioning.
    """
    texts = select_texts_by_id(docs, id_col, text_col).withColumn(
        "text", to_valid_utf8("text")
    )
    (n_bytes,) = texts.agg(F.sum(octet_length("text") + DOCUMENT_BYTES)).first()
    n_pools = 1 + (n_bytes or 0) // pool_bytes

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("doc_id")
        encoded = [
            encoder(batch["text"]) for batch in slice_text_batches(pool.to_batches())
        ]
        token_ids, doc_offsets = append_end_id(pa.concat_arrays(encoded), eos_id)
        sequences = pack_windows(np.diff(doc_offsets).tolist(), capacity, max_padding)
        doc_indices, starts, lengths = np.array(
            list(itertools.chain.from_iterable(sequences))
        ).T
        sequence_bounds = lengths_to_offsets(list(map(len, sequences)))
        sequence_indices = row_numbers(sequence_bounds)
        segment_offsets = lengths_to_offsets(lengths)
        segments = [
            token_ids[start : start + n]
            for start, n in zip(doc_offsets[doc_indices] + starts, lengths)
        ]
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids": pack_binary(np.concatenate(segments), segment_offsets).cast(
                    pa.binary()
                ),
                "doc_tokens": np.diff(doc_offsets)[doc_indices],
                "sequence_id": sequence_indices * n_pools + pool["pool"][0].as_py(),
                "offset": segment_offsets[:-1]
                - segment_offsets[sequence_bounds[sequence_indices]],
            }
        )

    pooled_texts = texts.withColumn("pool", pmod(xxhash64("doc_id"), lit(n_pools)))
    pools = repartition_by_keys(pooled_texts, "pool", at_most=n_pools).groupBy("pool")
    return pools.applyInArrow(pack_pool, SEGMENT_SCHEMA)


def build_padded_sequences(
    segments: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens`` (before padding) and ``ids``.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    ordered_segments = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        reduce(
            ordered_segments, lit(b""), lambda acc, segment: concat(acc, segment)
        ).alias("ids"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    pad_hex = np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()
    padding = unhex(repeat(lit(pad_hex), pad_length.cast("int")))
    return sequences.withColumn("ids", concat("ids", padding))
