"""Mergeable score histograms for estimating the area under a curve with a proven error bound.

Each class has its own bins, defined by rank rather than by score. In descending score order, a bin
holds about ``BIN_FRACTION`` times the number of rows above it, so the top of the curve, where
precision is most sensitive, stays exact. A large group of tied rows keeps its exact score.

Rebinning accumulates error, so histograms are stored in *tiers*: tier ``t`` has been binned ``t``
times, and is rebinned only when that shrinks it by a factor of ``FAN_IN``. Each tier adds a
relative error of at most ``BIN_FRACTION`` to the count above any score, and changes the ROC AUC by
at most ``BIN_FRACTION``. Ten tiers, and so an error of 0.005, suffice for 10^13 rows, regardless of
score distribution, arrival order or batching.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, inline

from hingeline.functions.matrices import coalesce_batches, split_by
from hingeline.operators.curves import build_curve_from_bins

BIN_FRACTION = 0.0005
FAN_IN = 8
SUMMARY_BATCH_BYTES = 64 << 20
HISTOGRAM_SCHEMA = "y double, tier long, scores array<double>, counts array<long>"


class Histogram(NamedTuple):
    """Scores and their row counts for one class, after ``tier`` rounds of binning."""

    tier: int
    scores: np.ndarray
    counts: np.ndarray


def update_histograms(
    scored: DataFrame,
    key: str,
    previous: DataFrame | None = None,
    bin_fraction: float = BIN_FRACTION,
) -> DataFrame:
    """Merge ``scored`` into the ``previous`` histograms, returning a row per key, class and tier.

    Each task pre-aggregates its rows, so only histograms are shuffled.
    """

    def merge_to_batches(
        group_key: tuple, histograms: Iterable[Histogram]
    ) -> Iterator[pa.RecordBatch]:
        key_columns = {
            name: pa.repeat(value, 1) for name, value in zip((key, "y"), group_key)
        }
        for merged in merge_histograms(histograms, bin_fraction):
            yield pa.record_batch(
                key_columns
                | {name: [value] for name, value in merged._asdict().items()}
            )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, SUMMARY_BATCH_BYTES):
            for key_value, key_rows in split_by(table, key):
                for y, rows in split_by(key_rows, "y"):
                    unbinned = Histogram(
                        0, rows["score"].to_numpy(), np.ones(len(rows), np.int64)
                    )
                    yield from merge_to_batches((key_value, y), [unbinned])

    def merge_class(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return merge_to_batches(
            group_key,
            (
                _histogram_from_row(batch, row_idx)
                for batch in batches
                for row_idx in range(len(batch))
            ),
        )

    schema = f"{key} {scored.schema[key].dataType.simpleString()}, {HISTOGRAM_SCHEMA}"
    partial_histograms = scored.select(key, "score", "y").mapInArrow(
        summarize_partition, schema
    )
    if previous is not None:
        partial_histograms = partial_histograms.unionByName(
            previous.select(*partial_histograms.columns)
        )
    return partial_histograms.groupBy(key, "y").applyInArrow(merge_class, schema)


def build_curve_from_histograms(histograms: DataFrame, key: str) -> DataFrame:
    """Build a curve from histograms, treating each bin as a single score threshold."""
    bins = histograms.select(key, "y", inline(arrays_zip("scores", "counts")))
    class_counts = bins.groupBy(key, col("scores").alias("threshold")).agg(
        F.sum(expr("if(y > 0, counts, 0)")).alias("positives"),
        F.sum(expr("if(y > 0, 0, counts)")).alias("negatives"),
    )
    return build_curve_from_bins(class_counts, [key])


def merge_histograms(
    histograms: Iterable[Histogram], bin_fraction: float = BIN_FRACTION
) -> list[Histogram]:
    """Merge into at most one histogram per tier, with distinct scores in descending order."""
    tiers: dict[int, Histogram] = {}
    for histogram in histograms:
        while True:
            histogram = _combine_histograms(
                histogram,
                *([tiers.pop(histogram.tier)] if histogram.tier in tiers else []),
            )
            n_bins = (
                1 + math.log1p(histogram.counts.sum() * bin_fraction)
            ) / bin_fraction
            if len(histogram.scores) <= FAN_IN * n_bins:
                break
            histogram = _rebin_histogram(histogram, bin_fraction)
        tiers[histogram.tier] = histogram
    return list(tiers.values())


def _combine_histograms(*histograms: Histogram) -> Histogram:
    _, scores, counts = zip(*histograms)
    unique_scores, inverse_idx = np.unique_inverse(np.concatenate(scores))
    totals = np.zeros(len(unique_scores), np.int64)
    np.add.at(totals, inverse_idx, np.concatenate(counts))
    return Histogram(
        histograms[0].tier, unique_scores[::-1].copy(), totals[::-1].copy()
    )


def _rebin_histogram(histogram: Histogram, bin_fraction: float) -> Histogram:
    """Assign each score to a bin by its midrank, and represent each bin by its median score."""
    cumulative_counts = np.cumsum(histogram.counts)
    bin_ids = np.log(cumulative_counts - histogram.counts / 2) // math.log1p(
        bin_fraction
    )
    bin_ends = cumulative_counts[np.append(bin_ids[1:] != bin_ids[:-1], True)]
    counts = np.diff(bin_ends, prepend=0)
    medians = histogram.scores[
        np.searchsorted(cumulative_counts, bin_ends - counts / 2)
    ]
    return Histogram(histogram.tier + 1, medians, counts)


def _histogram_from_row(batch: pa.RecordBatch, row_idx: int) -> Histogram:
    arrays = (batch[name][row_idx].values.to_numpy() for name in ("scores", "counts"))
    return Histogram(batch["tier"][row_idx].as_py(), *arrays)
