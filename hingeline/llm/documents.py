"""Shared helpers for corpus operators: document id handling and Arrow batching of text."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from hingeline.llm.arrays import bounded_slices
from hingeline.operators.distribution import broadcast_or_materialize
from hingeline.session import BATCH_BYTES_KEY

# Limit the text processed at once, since UDFs need tens of bytes of memory per input byte.
SLICE_BYTES = 2 << 20

Columns = Mapping[str, object]

logger = logging.getLogger(__name__)


def to_valid_utf8(text: Column | str) -> Column:
    """Convert a text column to valid UTF-8. Null becomes empty, and invalid bytes become U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def to_bytes(text: Column | str) -> Column:
    """Cast a text column to its raw bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def deduplicate_by_id(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Return one row per non-null id, for operators whose results reference rows by id.

    For duplicate ids, keeps a row with the greatest ``value_col``. Logs a warning if any id is null
    or duplicated. If the ids are already unique and non-null, this costs one pass over the id
    column, and no other columns are shuffled.
    """
    id_counts = df.select(col(id_col).alias("id")).groupBy("id").count()
    if id_counts.where("id IS NULL OR count > 1").isEmpty():
        return df
    logger.warning(
        "%s is null or repeated in some rows; taking one row for each id", id_col
    )
    max_row = max_by(struct("*"), struct(value_col)).alias("row")
    non_null_rows = df.where(col(id_col).isNotNull())
    return non_null_rows.groupBy(col(id_col).alias("id")).agg(max_row).select("row.*")


def select_texts_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated with :func:`deduplicate_by_id`."""
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    return deduplicate_by_id(texts, "doc_id", "text")


def filter_kept_rows(df: DataFrame, id_col: str, decisions: DataFrame) -> DataFrame:
    """Drop the rows for which ``kept`` is false in ``decisions``, whose first column is the id."""
    dropped = broadcast_or_materialize(
        decisions.where(~col("kept")).select(decisions.columns[0])
    )
    return df.join(dropped, df[id_col] == dropped[0], "left_anti")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in ``column``, or a single row."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _slice_by_bytes(batch[column], max_bytes)
        )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array | Columns], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited slices of whole texts.

    For a struct result, ``func`` returns a mapping of field names to values.
    """
    _use_small_batches(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _slice_by_bytes(texts, SLICE_BYTES):
                result = func(texts[row_slice])
                if isinstance(result, Mapping):
                    result = _to_record_batch(
                        result, pa.schema(arrow_type)
                    ).to_struct_array()
                yield result.cast(arrow_type)
        _release_memory()

    # Mark as nondeterministic so the optimiser cannot inline the call into every filter and field.
    return arrow_udf(process_slices, result_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields mappings of column names to values.

    The values can be lists, NumPy arrays or Arrow arrays.
    """
    _use_small_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def _use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already configures a batch size.

    Each running task holds several off-heap copies of a batch, which Spark defaults to 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, 4 * SLICE_BYTES)


def _release_memory() -> None:
    """Release unused Arrow pool memory, which a reused worker would otherwise retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )
