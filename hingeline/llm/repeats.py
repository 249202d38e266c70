"""Exact substring deduplication of a corpus using suffix arrays.

A byte is removed if it is covered by a *window* of ``window`` bytes that also occurs at another
position in any document. Such windows would be adjacent in a suffix array of the whole corpus.
Since equal windows share an anchor (see ``anchors``), the array is instead built in independent
parts, one per anchor:

1. Shuffle only the anchor hashes first. An anchor that occurs once cannot be part of a repeat.
2. For each remaining anchor, group the *excerpts* (the text covered by its windows) and build a
   suffix array over them to find the repeated windows by exact byte comparison.
3. An anchor with too much text for one part is *skewed*. Pre-aggregate its identical excerpts
   before the shuffle, and re-split the distinct ones using longer anchors. The longest anchor is
   the window itself, so part size does not grow with the corpus and no data is skipped.

Each part emits the windows that do *not* repeat. These have exactly one position each, so results
never need to be joined back to every copy of an excerpt.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, size, struct, udf

from hingeline.functions.matrices import slices
from hingeline.llm.anchors import NGRAM_BYTES, AnchorRuns, anchor_runs
from hingeline.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    pack_lists,
    ranges,
    row_numbers,
    row_sums,
    run_offsets,
    unpack_binary,
)
from hingeline.llm.checkpoints import checkpoint
from hingeline.llm.documents import (
    Columns,
    to_bytes,
    select_texts_by_id,
    map_batches,
    deduplicate_by_id,
    slice_text_batches,
)
from hingeline.llm.suffix_array import shares_prefix, build_suffix_arrays
from hingeline.operators.distribution import spread

WINDOW_BYTES = 400
PART_BYTES = 16 << 10
# Bytes of text to sort per batch. Suffix sorting uses about 100 bytes of memory per input byte.
SORTED_BYTES = 1 << 20
EXCERPTS_PER_BATCH = 16_384
# Anchor lengths to try in order, as fractions of the window size.
ANCHOR_FRACTIONS = (0.33, 0.75, 0.96, 1.0)

RUN_SCHEMA = "doc_id long, first int, length int, key long, n_anchors int"
EXCERPT_SCHEMA = "doc_id long, first int, key long, text binary, copies long"
UNIQUE_SPAN_SCHEMA = "doc_id long, first int, end int"
EDIT_SCHEMA = "doc_id long, spans array<struct<start int, end int>>, kept binary"


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return ``doc_id``, removed ``spans`` and ``kept`` bytes for each document with repeats.

    Spans are maximal ranges of removed UTF-8 bytes, sorted and end-exclusive. All occurrences are
    removed, including the first; they may overlap but never cross documents. Null texts and texts
    shorter than a window are unaffected, and empty input returns no rows. Null and duplicate ids
    are handled by :func:`deduplicate_by_id`, so a duplicated row does not match itself.
    ``part_bytes`` limits the input size of each suffix array and does not affect the result.
    """
    if window < NGRAM_BYTES:
        raise ValueError(f"a window has at least {NGRAM_BYTES} bytes")
    texts = select_texts_by_id(docs, id_col, text_col).withColumn(
        "text", to_bytes("text")
    )
    min_size, *larger_sizes = (
        max(NGRAM_BYTES, int(window * frac)) for frac in ANCHOR_FRACTIONS
    )
    candidates = _with_shared_runs(texts, window, min_size)
    unique = _find_unique_windows(candidates, window, larger_sizes, part_bytes)
    per_doc = unique.groupBy("doc_id").agg(
        collect_list(struct("first", "end")).alias("unique")
    )
    joined = candidates.join(checkpoint(per_doc, "unique-windows"), "doc_id", "left")
    return map_batches(
        joined, partial(_remove_repeated_windows, window=window), EDIT_SCHEMA
    )


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` and any partial UTF-8 characters left over."""

    @udf("string", useArrow=True)
    def decode_utf8(data: bytes) -> str:
        return data.decode(errors="ignore")

    docs = deduplicate_by_id(docs, id_col, text_col)
    edits = find_repeats(docs, window, id_col, text_col)
    texts = edits.select("doc_id", decode_utf8("kept").alias("kept"))
    rows = docs.select(col(id_col).alias("doc_id"), struct("*").alias("row"))
    text = coalesce("kept", col("row")[text_col])
    joined = rows.join(texts, "doc_id", "left")
    return joined.select(col("row").withField(text_col, text).alias("row")).select(
        "row.*"
    )


def _with_shared_runs(texts: DataFrame, window: int, anchor_size: int) -> DataFrame:
    """Return the texts containing a repeated anchor, with those anchors' runs in ``runs``."""

    def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            if runs := _compute_anchor_runs(batch, window, anchor_size):
                yield runs.append_column("doc_id", batch["doc_id"].take(runs["row"]))

    runs = checkpoint(map_batches(texts, emit_runs, RUN_SCHEMA), "anchor-runs")
    totals = runs.groupBy("key").agg(
        F.sum("n_anchors").alias("occurrences"), F.sum("length").alias("key_bytes")
    )
    shared = checkpoint(
        totals.where("occurrences > 1").drop("occurrences"), "shared-anchors"
    )
    run = struct("first", "length", "key", "key_bytes")
    doc_runs = (
        runs.join(shared, "key").groupBy("doc_id").agg(collect_list(run).alias("runs"))
    )
    return checkpoint(texts.join(doc_runs, "doc_id"), "anchor-holders")


def _compute_anchor_runs(
    texts: pa.RecordBatch, window: int, anchor_size: int
) -> pa.RecordBatch:
    run_chunks = anchor_runs(*unpack_binary(texts["text"]), window, anchor_size)
    return pa.record_batch(
        dict(zip(AnchorRuns._fields, map(np.concatenate, zip(*run_chunks))))
    )


def _find_unique_windows(
    docs: DataFrame, window: int, anchor_sizes: Sequence[int], part_bytes: int
) -> DataFrame:
    """Return ``[first, end)`` ranges of start offsets of the windows in ``runs`` that occur once."""
    parts = [_explode_excerpts(docs, f"run.key_bytes <= {part_bytes}")]
    singletons = []
    skewed = _deduplicate_excerpts(
        _explode_excerpts(docs, f"run.key_bytes > {part_bytes}"), "key_bytes"
    )
    for anchor_size in anchor_sizes:
        if skewed.isEmpty():
            break
        resplit = _deduplicate_excerpts(
            _resplit_excerpts(spread(skewed), window, anchor_size), "n_anchors"
        )
        totals = resplit.groupBy("key").agg(
            F.sum(F.length("text")).alias("key_bytes"),
            F.sum(col("copies") * col("n_anchors")).alias("occurrences"),
        )
        with_totals = checkpoint(
            resplit.join(checkpoint(totals, "anchor-sizes"), "key"), "excerpts"
        )
        singletons.append(with_totals.where("occurrences = 1"))
        parts.append(
            with_totals.where(f"occurrences > 1 AND key_bytes <= {part_bytes}")
        )
        skewed = with_totals.where(f"occurrences > 1 AND key_bytes > {part_bytes}")

    candidates = reduce(
        DataFrame.union, (df.select(parts[0].columns) for df in [*parts, skewed])
    )
    span_exprs = "doc_id", "first", f"first + length(text) - {window - 1}"
    singleton_spans = (excerpts.selectExpr(*span_exprs) for excerpts in singletons)
    return reduce(
        DataFrame.union, singleton_spans, _search_suffix_arrays(candidates, window)
    )


def _explode_excerpts(docs: DataFrame, condition: str) -> DataFrame:
    """Return one row per ``run`` matching ``condition``, with the bytes that it covers."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
            yield from _extract_excerpts(
                batch, runs.append_column("row", pc.list_parent_indices(batch["runs"]))
            )

    filtered = docs.selectExpr(
        "doc_id",
        "0 AS first",
        "text",
        "1L AS copies",
        f"filter(runs, run -> {condition}) AS runs",
    )
    return map_batches(
        filtered.where(size("runs") > 0), extract, f"{EXCERPT_SCHEMA}, key_bytes long"
    )


def _resplit_excerpts(excerpts: DataFrame, window: int, anchor_size: int) -> DataFrame:
    def resplit(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            yield from _extract_excerpts(
                batch, _compute_anchor_runs(batch, window, anchor_size)
            )

    return map_batches(excerpts, resplit, f"{EXCERPT_SCHEMA}, n_anchors int")


def _extract_excerpts(texts: pa.RecordBatch, runs: pa.RecordBatch) -> Iterator[Columns]:
    """Extract each run's excerpt, deduplicating within each batch and summing ``copies``."""
    full_texts = texts["text"].to_pylist()
    for run_batch in (runs[rows] for rows in slices(len(runs), EXCERPTS_PER_BATCH)):
        spans = zip(*run_batch.select(["row", "first", "length"]).to_pydict().values())
        excerpts = pa.array(
            [full_texts[row][start : start + length] for row, start, length in spans]
        )
        encoded = excerpts.dictionary_encode()
        copies = np.bincount(encoded.indices, texts["copies"].take(run_batch["row"]))
        run_batch = run_batch.take(np.unique(encoded.indices, return_index=True)[1])
        yield dict(zip(run_batch.column_names, run_batch.columns)) | {
            "doc_id": texts["doc_id"].take(run_batch["row"]),
            "first": pc.add(texts["first"].take(run_batch["row"]), run_batch["first"]),
            "text": encoded.dictionary,
            "copies": copies.astype(np.int64),
        }


def _deduplicate_excerpts(excerpts: DataFrame, extra_col: str) -> DataFrame:
    """Deduplicate excerpts and sum ``copies``. The position is only valid if ``copies`` is 1."""
    min_exprs = (F.min(name).alias(name) for name in ("doc_id", "first", extra_col))
    deduped = excerpts.groupBy("key", "text").agg(
        *min_exprs, F.sum("copies").alias("copies")
    )
    return checkpoint(deduped, "distinct-excerpts")


def _search_suffix_arrays(excerpts: DataFrame, window: int) -> DataFrame:
    """Build a suffix array over each anchor's distinct excerpts and return the unique windows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_keys(
            slice_text_batches(batches, max_bytes=SORTED_BYTES)
        ):
            encoded = batch["text"].dictionary_encode()
            codes = encoded.indices.to_numpy()
            data, offsets = unpack_binary(encoded.dictionary)
            parts = np.append(
                offsets[codes[run_offsets(batch["key"].to_numpy())[:-1]]], len(data)
            )
            suffixes = build_suffix_arrays(data, parts)

            # Position weights: 2 in a duplicated excerpt, otherwise 1, or 0 if no window fits.
            n_windows = np.diff(offsets) - window + 1
            weights = np.zeros(len(data), np.int32)
            copies = np.bincount(codes, batch["copies"]).clip(max=2)
            weights[ranges(offsets[:-1], n_windows)] = np.repeat(copies, n_windows)
            group_offsets = np.append(
                np.flatnonzero(~shares_prefix(data, suffixes, window)), len(data)
            )
            is_unique = np.empty(len(data), bool)
            is_unique[suffixes] = np.repeat(
                row_sums(weights[suffixes], group_offsets) == 1, np.diff(group_offsets)
            )

            starts, ends, span_offsets = _mask_to_spans(
                is_unique & (weights > 0), offsets
            )
            counts = np.diff(span_offsets)[codes]
            span_indices = ranges(span_offsets[codes], counts)
            rows = row_numbers(lengths_to_offsets(counts))
            excerpt_starts = batch["first"].to_numpy()[rows]
            yield {
                "doc_id": batch["doc_id"].take(rows),
                "first": excerpt_starts + starts[span_indices],
                "end": excerpt_starts + ends[span_indices],
            }

    # Sort by size to batch similar-sized parts, which need the same number of sorting steps.
    partitioned = excerpts.repartition("key").sortWithinPartitions("key_bytes", "key")
    return map_batches(partitioned, search, UNIQUE_SPAN_SCHEMA)


def _align_batches_to_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Move rows between adjacent batches so that no key is split across batches."""
    buffered = next(batches, None)
    for batch in batches:
        n_same_key = pc.sum(pc.equal(batch["key"], buffered["key"][-1])).as_py()
        buffered = pa.concat_batches([buffered, batch[:n_same_key]])
        if n_same_key < len(batch):
            yield buffered
            buffered = batch[n_same_key:]
    if buffered is not None:
        yield buffered


def _remove_repeated_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Remove each text's repeated windows: those in ``runs`` but not in ``unique``."""
    for batch in slice_text_batches(batches):
        data, offsets = unpack_binary(batch["text"])
        run_rows, unique_rows = (
            pc.list_parent_indices(batch[name]) for name in ("runs", "unique")
        )
        run_starts, lengths, *_ = batch["runs"].flatten().flatten()
        run_starts = offsets[run_rows] + run_starts
        is_repeated = _spans_to_mask(
            run_starts, run_starts + lengths - window + 1, len(data)
        )
        bounds = (
            offsets[unique_rows] + bound
            for bound in batch["unique"].flatten().flatten()
        )
        is_repeated &= ~_spans_to_mask(*bounds, len(data))

        run_starts, ends, _ = _mask_to_spans(is_repeated, offsets[[0, -1]])
        is_removed = _spans_to_mask(run_starts, ends + window - 1, len(data))
        starts, ends, span_offsets = _mask_to_spans(is_removed, offsets)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        edits = {
            "doc_id": batch["doc_id"],
            "spans": pack_lists(spans, span_offsets),
            "kept": pack_binary(
                data[~is_removed],
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
        yield pa.record_batch(edits).filter(np.diff(span_offsets) > 0)


def _spans_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any span. Spans may overlap."""
    depth_change = np.zeros(length + 1, np.int32)
    np.add.at(depth_change, starts, 1)
    np.add.at(depth_change, ends, -1)
    return np.cumsum(depth_change[:-1], dtype=np.int32) > 0


def _mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return row-relative starts and ends of maximal True runs, and per-row offsets into them."""
    bounds = np.union1d(run_offsets(mask), offsets)
    runs = np.flatnonzero(mask[bounds[:-1]])
    span_offsets = np.searchsorted(bounds[runs], offsets)
    row_starts = offsets[row_numbers(span_offsets)]
    return bounds[runs] - row_starts, bounds[runs + 1] - row_starts, span_offsets
