"""Binary storage for a tokenised corpus, with random access to tokens by position.

A corpus is a directory. Each task writes one file under ``data``, as a sequence of *segments* that
contain whole documents. A segment is a sequence of little-endian 64-bit words::

    "HLTOKEN1", number of documents, number of leading documents with a null id
    the document ids
    the start offset of each document's tokens, followed by the final end offset
    the token ids, as one directly addressable code (see ``addressable_codes``)

The Parquet table ``index`` lists each segment with ``start``, the corpus position of its first
token. It is written last, from the results of successful task attempts. Each attempt uses a unique
file name, so orphaned files from lost executors are never read.

Tasks open the files with ``pyarrow.fs``, so the directory must be on a file system that all
executors share and that PyArrow supports, such as a network mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, monotonically_increasing_id

from hingeline.llm import addressable_codes
from hingeline.llm.addressable_codes import WORD
from hingeline.llm.arrays import pack_binary, run_offsets
from hingeline.llm.documents import (
    SLICE_BYTES,
    Columns,
    map_batches,
    to_valid_utf8,
    slice_text_batches,
)
from hingeline.llm.tokenizer import Encoder, append_end_id
from hingeline.operators.distribution import repartition_by_keys
from hingeline.operators.ordering import add_running_totals
from hingeline.sources.files import qualify_path, require_path_absent
from hingeline.sources.workspace import write_table

MAGIC = int.from_bytes(b"HLTOKEN1", "little")
SEGMENT_SCHEMA = (
    "file string, byte_offset long, n_bytes long, n_docs long, n_tokens long"
)
# Bucket size, in tokens, for the equi-join that matches positions to segments.
TOKENS_PER_CHUNK = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_text_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Encode each row, append ``end_id``, write in ascending id order and return the index.

    A null or empty text produces only the end id. Null ids sort first, ties on id are ordered by
    text, and rows are not deduplicated. An empty input produces an empty index. Raises an error if
    ``path`` already exists.
    """
    require_path_absent(docs.sparkSession, path)
    path = qualify_path(docs.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = slice_text_batches(batches, max_bytes=segment_text_bytes)
        if (first_slice := next(slices, None)) is None:
            return
        file_system, data_dir = _resolve_data_dir(path)
        file_system.create_dir(data_dir)
        file_name = f"{uuid.uuid4().hex}.dac"
        index_rows = []
        with file_system.open_output_stream(f"{data_dir}/{file_name}") as file:
            for batch in itertools.chain([first_slice], slices):
                ids, offsets = append_end_id(encoder(batch["text"]), end_id)
                segment = _encode_segment(batch["doc_id"], ids, offsets)
                index_rows.append(
                    (file_name, file.tell(), segment.nbytes, len(batch), len(ids))
                )
                file.write(segment)
        yield dict(
            zip(
                ("file", "byte_offset", "n_bytes", "n_docs", "n_tokens"),
                zip(*index_rows),
            )
        )

    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), to_valid_utf8(text_col).alias("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    segments = map_batches(sorted_texts, write_partition, SEGMENT_SCHEMA)
    segments_with_id = segments.withColumn("segment", monotonically_increasing_id())
    index = add_running_totals(segments_with_id, [], "segment", ["n_tokens"]).select(
        expr("n_tokens_so_far - n_tokens AS start"), *segments.columns
    )
    return write_table(index, f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``."""
    path = qualify_path(spark, path)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            doc_ids, offsets, encoded_ids = _open_segment(path, entry)
            yield {
                "doc_id": doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack_binary(addressable_codes.decode(encoded_ids), offsets),
            }

    index = repartition_by_keys(spark.read.parquet(f"{path}/index"), "start")
    return map_batches(
        index, read_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(
    positions: DataFrame, path: str, position_col: str = "position"
) -> DataFrame:
    """Return ``position`` and ``token_id`` for each row, without decoding neighbouring tokens.

    The id is null if the position is null or out of range. On a mounted file system, only the
    pages containing the token are read; on a remote store, its whole segment is fetched.
    """
    spark = positions.sparkSession
    path = qualify_path(spark, path)

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            bounds = run_offsets(batch["start"].fill_null(-1).to_numpy())
            for segment_rows in (
                batch[start:end] for start, end in itertools.pairwise(bounds)
            ):
                (entry,), ids = segment_rows[:1].to_pylist(), pa.nulls(
                    len(segment_rows)
                )
                if entry["file"]:
                    indices = segment_rows["position"].to_numpy() - entry["start"]
                    ids = addressable_codes.values_at(
                        _open_segment(path, entry)[2], indices
                    )
                yield {"position": segment_rows["position"], "token_id": ids}

    buckets_sql = f"sequence(start div {TOKENS_PER_CHUNK}, (start + n_tokens) div {TOKENS_PER_CHUNK})"
    index = spark.read.parquet(f"{path}/index").withColumn(
        "stretch", explode(expr(buckets_sql))
    )
    join_condition = expr(
        f"position div {TOKENS_PER_CHUNK} = stretch"
        " AND position >= start AND position < start + n_tokens"
    )
    lookups = positions.select(col(position_col).cast("long").alias("position"))
    joined = lookups.join(index, join_condition, "left").sortWithinPartitions("start")
    return map_batches(joined, lookup_partition, "position long, token_id long")


def _encode_segment(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    header = np.array([MAGIC, len(doc_ids), doc_ids.null_count], WORD)
    doc_table = np.concatenate([doc_ids.fill_null(0).to_numpy(), offsets]).view(WORD)
    return np.concatenate([header, doc_table, addressable_codes.encode(ids)])


def _open_segment(path: str, entry: dict) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Read the document ids, token offsets and encoded token ids of an index entry's segment."""
    file_system, data_dir = _resolve_data_dir(path)
    with file_system.open_input_file(f"{data_dir}/{entry['file']}") as file:
        file.seek(entry["byte_offset"])
        buffer = file.read_buffer(entry["n_bytes"])
    words = np.frombuffer(buffer, WORD, buffer.size // WORD.itemsize)
    if buffer.size != entry["n_bytes"] or words[0] != MAGIC:
        raise ValueError(
            f"{entry['file']} has no whole segment at byte {entry['byte_offset']}"
        )
    n_docs, n_null_ids = words[1:3].tolist()
    doc_ids, offsets, encoded_ids = np.split(words[3:], [n_docs, 2 * n_docs + 1])
    null_mask = np.arange(n_docs) < n_null_ids
    return (
        pa.array(doc_ids.view(np.int64), mask=null_mask),
        offsets.view(np.int64),
        encoded_ids,
    )


def _resolve_data_dir(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith("file:"):
        return (
            pyarrow.fs.LocalFileSystem(use_mmap=True),
            re.sub("^file:/+", "/", path) + "/data",
        )
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path) + "/data")
