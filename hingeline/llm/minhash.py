"""Near-duplicate detection using min-max hashing, with every edge verified on full shingle sets.

Each permutation of the shingles yields two signature values: its minimum and maximum. Each matches
between two sets with probability equal to their Jaccard similarity. The two are negatively
correlated, giving an unbiased, lower-variance estimate with half the hash evaluations (Ji, Li, Yan,
Tian and Zhang, 2013). LSH banding of the signatures assigns documents to buckets.

The candidate pairs within a bucket are never fully materialised:

1. Documents with identical shingle sets are linked to a single representative.
2. Each bucket member is compared with the bucket's leader. A leader and the members of all its
   buckets form a *star* graph.
3. If a star still spans several connected components, its *unmatched* members (those outside the
   largest component) are compared with all members, in tiles that emit only component merges.
4. A star with many unmatched members, typically caused by shared boilerplate, is first re-bucketed
   by its members' rarest shingles. This prefix filtering introduces no false negatives.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    max_by,
    row_number,
    struct,
)

from hingeline.llm.arrays import (
    byte_set,
    matrix_to_lists,
    lengths_to_offsets,
    pack_lists,
    row_numbers,
    row_sums,
    run_offsets,
)
from hingeline.llm.checkpoints import checkpoint
from hingeline.llm.components import (
    assign_bucket_leaders,
    connected_components,
    local_components,
    relabel,
)
from hingeline.llm.documents import (
    Columns,
    filter_kept_rows,
    select_texts_by_id,
    map_batches,
    deduplicate_by_id,
    make_text_udf,
    slice_text_batches,
)
from hingeline.llm.words import split_lowercase_words, hash_ngrams, mix
from hingeline.operators.distribution import TileSide, broadcast_or_materialize, tiles

WORD_BYTES = ~byte_set(b" \t\n\v\f\r")
TILE_DOCS = 64
MAX_COMMON_SHINGLES = 100_000


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hasher configured with a similarity threshold and LSH parameters.

    Attributes:
        shingle_words: Words per shingle. Each shingle is represented by a 64-bit hash.
        min_percent: Minimum Jaccard similarity for near duplicates, as a percentage.
        band_values: Signature values per LSH band.
        miss_rate: Target false negative rate: the probability that a pair exactly at the
            threshold shares no bucket.
        seed: Random seed for the permutations.
    """

    shingle_words: int = 5
    min_percent: int = 75
    band_values: int = 5
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_percent < 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "min_percent lies between 0 and 100, and miss_rate between 0 and 1"
            )

    @property
    def n_permutations(self) -> int:
        """Number of permutations needed to meet ``miss_rate``, at two signature values each."""
        band_match_prob = (self.min_percent / 100) ** self.band_values
        return self.band_values * math.ceil(
            math.log(self.miss_rate) / math.log1p(-band_match_prob) / 2
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, as values and offsets."""
        words = split_lowercase_words(texts, WORD_BYTES)
        shingles, offsets = hash_ngrams(words, self.shingle_words, keep_short=True)
        for start, end in itertools.pairwise(offsets.tolist()):
            shingles[start:end].sort()
        unique_indices = run_offsets(row_numbers(offsets), shingles)[:-1]
        return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per set: per-permutation minima, then maxima. Empty sets get zeros."""
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(1 << 32, size=self.n_permutations, dtype=np.uint32) | 1
        )
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        min_max = np.zeros((2, self.n_permutations, len(offsets) - 1), np.uint32)
        for perm_idx, multiplier in enumerate(multipliers):
            permuted = values * multiplier
            min_max[0, perm_idx, non_empty_rows] = np.minimum.reduceat(
                permuted, offsets[non_empty_rows]
            )
            min_max[1, perm_idx, non_empty_rows] = np.maximum.reduceat(
                permuted, offsets[non_empty_rows]
            )
        return min_max.reshape(2 * self.n_permutations, -1).T

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute each text's shingle count, shingle set digest and LSH bucket for every band."""
        shingles, offsets = self.shingle_sets(texts)
        bands = self.signatures(shingles, offsets).reshape(
            len(texts), -1, self.band_values
        )
        buckets = np.arange(bands.shape[1], dtype=np.uint64) << np.uint64(32)
        for value_idx in range(self.band_values):
            buckets = mix(buckets, bands[:, :, value_idx])
        return {
            "n_shingles": np.diff(offsets),
            "digest": list(
                map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            ),
            "buckets": matrix_to_lists(buckets.astype(np.int64)),
        }

    def linked(
        self, intersection_size: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard similarity threshold."""
        return 100 * intersection_size >= self.min_percent * (
            size + other_size - intersection_size
        )


def find_near_duplicates(
    docs: DataFrame,
    hasher: MinMaxHash = MinMaxHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_docs: int = TILE_DOCS,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    yields one shingle; null, empty or blank text yields none and never matches. Each connected
    component of near duplicates is identified by its smallest id, and that document is kept. Null
    and duplicate ids are handled by :func:`deduplicate_by_id`. Empty input produces no rows.
    """
    texts = select_texts_by_id(docs, id_col, text_col)
    sketch_udf = make_text_udf(
        hasher.sketch, "n_shingles long, digest binary, buckets array<long>"
    )
    sketched_docs = texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )
    sketches = checkpoint(sketched_docs, "sketches")

    non_empty_sketches = sketches.where("n_shingles > 0").withColumnRenamed(
        "doc_id", "id"
    )
    duplicate_edges = _link_identical_sets(non_empty_sketches)
    unique_sketches = non_empty_sketches.join(duplicate_edges, "id", "left_anti")
    star_edges = _build_star_edges(
        unique_sketches.select("id", explode("buckets").alias("bucket"))
    )
    candidate_ids = broadcast_or_materialize(star_edges.select("id").distinct())
    candidate_texts = checkpoint(
        texts.toDF("id", "text").join(candidate_ids, "id", "semi"), "candidates"
    )

    components = connected_components(
        duplicate_edges.union(_verify_leader_edges(star_edges, candidate_texts, hasher))
    )
    unresolved = _find_unresolved_stars(star_edges.where("id != leader"), components)
    if not unresolved.isEmpty():
        oversized = unresolved.where(col("n_strays") > tile_docs)
        if not oversized.isEmpty():
            rebucketed = _find_unresolved_stars(
                _build_star_edges(
                    _prefix_filter_buckets(oversized, candidate_texts, hasher)
                ),
                components,
            )
            unresolved = unresolved.where(col("n_strays") <= tile_docs).union(
                rebucketed
            )
        edges = _verify_unmatched_edges(unresolved, candidate_texts, hasher, tile_docs)
        components = connected_components(edges, known=components)

    initial_labels = sketches.select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    is_representative = col("doc_id") == col("component_id")
    return relabel(initial_labels, "component_id", components).withColumn(
        "kept", is_representative
    )


def drop_near_duplicates(
    docs: DataFrame,
    hasher: MinMaxHash = MinMaxHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all input columns."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    return filter_kept_rows(
        docs, id_col, find_near_duplicates(docs, hasher, id_col, text_col)
    )


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    leaders = sketches.groupBy("digest").agg(
        F.min("id").alias("leader"), count("*").alias("copies")
    )
    members = sketches.join(
        checkpoint(leaders.where("copies > 1"), "set-owners"), "digest"
    )
    return checkpoint(
        members.where("id != leader").select("id", "leader"), "equal-sets"
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    return checkpoint(
        assign_bucket_leaders(members, 2).select("id", "leader").distinct(), "stars"
    )


def _verify_leader_edges(
    star_edges: DataFrame, texts: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for pairs in slice_text_batches(slice_text_batches(batches), "leader_text"):
            leaders = pairs["leader_text"].dictionary_encode()
            member_sets, unique_leader_sets = _to_shingle_sets(
                pairs["text"], hasher
            ), _to_shingle_sets(leaders.dictionary, hasher)
            leader_sets = [
                unique_leader_sets[code] for code in leaders.indices.to_pylist()
            ]
            intersections = [
                np.intersect1d(a, b, assume_unique=True)
                for a, b in zip(member_sets, leader_sets)
            ]
            sizes = (
                np.array([len(s) for s in sets])
                for sets in (intersections, member_sets, leader_sets)
            )
            yield pairs.filter(hasher.linked(*sizes))

    members = star_edges.where("id != leader").join(texts, "id")
    pairs = members.join(texts.toDF("leader", "leader_text"), "leader")
    return map_batches(pairs, verify_pairs, "id long, leader long")


def _find_unresolved_stars(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of stars that span multiple components, labelled with ``component``.

    The ``stray`` column flags unmatched members: those outside their star's largest component.
    """
    labelled = relabel(
        star_edges.withColumn("component", col("id")), "component", components
    )
    component_sizes = labelled.groupBy("leader", "component").count()
    star_stats = component_sizes.groupBy("leader").agg(
        max_by("component", struct("count", "component")).alias("main"),
        (F.sum("count") - F.max("count")).alias("n_strays"),
    )
    unresolved = labelled.join(
        checkpoint(star_stats.where("n_strays > 0"), "open-stars"), "leader"
    )
    return checkpoint(
        unresolved.withColumn("stray", expr("component != main")), "strays"
    )


def _prefix_filter_buckets(
    members: DataFrame, texts: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    """Re-bucket members so that a star's near duplicates in different components share a bucket.

    Each of two matching sets lacks at most ``100 - min_percent`` percent of the other, so under a
    global shingle ordering their first shared shingle falls within that prefix of both. Shingles
    are ordered rarest first. Those unique to one component sort first and cannot merge components,
    so a set with enough of them is pruned. The leaders' shingles, which cause oversized stars, sort
    last without being counted. Members whose prefix includes any of them share one bucket per star.
    """
    broadcast_leader_shingles = texts.sparkSession.sparkContext.broadcast(
        _collect_leader_shingles(members, texts, hasher)
    )

    def exclude_leader_shingles(text_batch: pa.Array) -> Columns:
        shingles, offsets = hasher.shingle_sets(text_batch)
        remaining = np.flatnonzero(~np.isin(shingles, broadcast_leader_shingles.value))
        remaining = pack_lists(shingles[remaining], np.searchsorted(remaining, offsets))
        return {"size": np.diff(offsets), "others": remaining}

    docs = members.select("id", "component").distinct().join(texts, "id")
    shingle_sets = docs.withColumn(
        "set",
        make_text_udf(exclude_leader_shingles, "size long, others array<long>")("text"),
    )
    shingle_sets = checkpoint(
        shingle_sets.select("id", "component", "set.*"), "shingle-sets"
    )
    # Minimum rank, counting from the most frequent, for a non-leader shingle to be in the prefix.
    shingle_sets = shingle_sets.withColumn(
        "needed",
        expr(f"ceil(size * {hasher.min_percent} / 100) - (size - size(others))"),
    )
    shingles = shingle_sets.select(
        "id", "component", "needed", explode("others").alias("bucket")
    )
    shingle_stats = shingles.groupBy("bucket").agg(
        count("*").alias("uses"),
        (F.min("component") < F.max("component")).alias("joins"),
    )
    shared_shingles = shingles.join(
        checkpoint(shingle_stats.where("joins"), "joining-shingles"), "bucket"
    )
    frequency_rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("uses"), "bucket")
    )
    prefix_shingles = shared_shingles.withColumn("from_last", frequency_rank).where(
        "from_last >= needed"
    )
    leader_buckets = members.join(
        shingle_sets.where("needed <= 0"), "id", "semi"
    ).select("id", "leader")
    return checkpoint(
        prefix_shingles.select("id", "bucket").union(leader_buckets), "prefixes"
    )


def _collect_leader_shingles(
    members: DataFrame, texts: DataFrame, hasher: MinMaxHash
) -> np.ndarray:
    """Collect up to ``MAX_COMMON_SHINGLES`` leader shingles, starting with the largest stars.

    The selection affects only performance, not which edges are found.
    """

    def to_shingle_lists(text_batch: pa.Array) -> pa.Array:
        return pack_lists(*hasher.shingle_sets(text_batch))

    leaders = members.groupBy(col("leader").alias("id")).count().join(texts, "id")
    shingles = leaders.withColumn(
        "own", explode(make_text_udf(to_shingle_lists, "array<long>")("text"))
    )
    sorted_shingles = shingles.select("count", "own").orderBy(desc("count"), "own")
    return sorted_shingles.limit(MAX_COMMON_SHINGLES).toArrow()["own"].to_numpy()


def _verify_unmatched_edges(
    members: DataFrame, texts: DataFrame, hasher: MinMaxHash, tile_docs: int
) -> DataFrame:
    def compare_tile(unmatched: pa.Table, candidates: pa.Table) -> pa.Table:
        edges = [np.zeros((2, 0), np.int64)]
        if len(unmatched) and len(candidates):
            batches = slice_text_batches(
                unmatched.to_batches() + candidates.to_batches()
            )
            shingle_sets = [
                s for batch in batches for s in _to_shingle_sets(batch["text"], hasher)
            ]
            codes = (
                pa.array(np.concatenate(shingle_sets))
                .dictionary_encode()
                .indices.to_numpy()
            )
            unmatched_sizes, candidate_sizes = np.split(
                np.array([len(s) for s in shingle_sets]), [len(unmatched)]
            )
            *unmatched_codes, candidate_codes = np.split(
                codes, np.cumsum(unmatched_sizes)
            )
            for doc_codes, component in zip(
                unmatched_codes, unmatched["component"].to_pylist()
            ):
                overlaps = row_sums(
                    np.isin(candidate_codes, doc_codes, kind="table"),
                    lengths_to_offsets(candidate_sizes),
                )
                matched_components = candidates["component"].to_numpy()[
                    hasher.linked(overlaps, len(doc_codes), candidate_sizes)
                ]
                edges.append(
                    np.stack(
                        [
                            matched_components,
                            np.full_like(matched_components, component),
                        ]
                    )
                )
        nodes, roots = local_components(*np.concatenate(edges, axis=1))
        return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)

    member_texts = checkpoint(members.join(texts, "id"), "stray-texts")
    unmatched, candidates = (
        TileSide(side.select("leader", "id", "component", "text"), ["id"], tile_docs)
        for side in (member_texts.where("stray"), member_texts)
    )
    return tiles(unmatched, candidates, "leader").applyInArrow(
        compare_tile, "node long, root long"
    )


def _to_shingle_sets(texts: pa.Array, hasher: MinMaxHash) -> list[np.ndarray]:
    shingles, offsets = hasher.shingle_sets(texts)
    return np.split(shingles, offsets[1:-1])
