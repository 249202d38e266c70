"""Labelled points cached as dense blocks, for algorithms that make multiple passes over the data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from hingeline.functions.matrices import (
    coalesce_batches,
    slices,
    split_by,
    to_list_array,
    to_matrix,
)
from hingeline.operators.distribution import (
    limit_partition_size,
    tree_reduce_partitions,
)

ROWS_PER_BLOCK = 2048
# Packing holds several copies of a buffer this size at once, and workers do not release the memory.
COALESCE_TARGET_BYTES = 4 << 20


class Block(NamedTuple):
    """A batch of rows from one *cell*: a fold, month or other group used to build training sets."""

    cell: int
    x: np.ndarray
    y: np.ndarray


SummarizeFn = Callable[[Iterable[Block]], np.ndarray]
MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Runs one pass over a dataset: summarises all its blocks and merges the summaries.
PassRunner = Callable[[SummarizeFn, MergeFn], np.ndarray]


class PackedPoints:
    """A context manager that caches ``points_df`` on the executors as binary-encoded blocks.

    Each pass then reads whole matrices in Python with no per-row conversion. The cache spills to
    disk and retains its lineage, so losing an executor only requires recomputing its partitions.
    """

    def __init__(self, points_df: DataFrame, cell: Column | None = None) -> None:
        cell = lit(0) if cell is None else cell
        partitioned_df = limit_partition_size(
            points_df.select(cell.cast("long").alias("cell"), "x", "y")
        )
        self._blocks = partitioned_df.mapInArrow(
            _pack_blocks, "cell long, x binary, y binary"
        )

    def __enter__(self) -> PackedPoints:
        self._blocks.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def run_pass(self, summarize: SummarizeFn, merge: MergeFn = np.add) -> np.ndarray:
        """Summarise the blocks of each partition, and merge the summaries."""
        return tree_reduce_partitions(
            self._blocks, lambda batches: summarize(_unpack_blocks(batches)), merge
        )

    def scores(self, score_fn: Callable[[Block], np.ndarray | None]) -> DataFrame:
        """Return ``(cell, y, scores)`` rows, skipping blocks where ``score_fn`` returns ``None``."""

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _unpack_blocks(batches):
                if (scores := score_fn(block)) is not None:
                    cell_ids = np.full(len(scores), block.cell)
                    yield pa.record_batch(
                        {
                            "cell": cell_ids,
                            "y": block.y,
                            "scores": to_list_array(scores),
                        }
                    )

        return self._blocks.mapInArrow(
            score_blocks, "cell long, y double, scores array<double>"
        )


def split_into_blocks(cell: int, table: pa.Table) -> list[Block]:
    """Split labelled points into blocks, stored column-major for fast column arithmetic."""
    x = to_matrix(table["x"])
    y = table["y"].to_numpy()
    chunks = slices(len(y), ROWS_PER_BLOCK)
    return [Block(cell, np.asfortranarray(x[chunk]), y[chunk]) for chunk in chunks]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches, COALESCE_TARGET_BYTES):
        for cell, rows in split_by(table, "cell"):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "cell": block.cell,
                        "x": block.x.T.tobytes(),
                        "y": block.y.tobytes(),
                    }
                    for block in split_into_blocks(cell.as_py(), rows)
                ]
            )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for cell, x, y in zip(batch["cell"], batch["x"], batch["y"]):
            labels = np.frombuffer(y.as_buffer())
            features = np.frombuffer(x.as_buffer()).reshape(-1, len(labels))
            yield Block(cell.as_py(), features.T, labels)
