"""Find near-duplicate embeddings by filtering on binary codes and verifying cosine similarity.

1. Identical vectors are counted and deduplicated.
2. Random-hyperplane LSH partitions the space into cells, using enough independent hash tables to
   meet the target miss rate. Only the codes (see ``binary_codes``) are shuffled to the cells.
3. Within each size-limited tile of a cell, a pair is a candidate if its estimated similarity plus
   the confidence margin reaches the threshold. Full vectors are fetched only for candidate pairs,
   and each pair is verified in the first table where it collides. Tiles output counts and
   components, never pairs.
4. In an oversized cell, the vectors within half the threshold angle of the leader form a *core*.
   By the triangle inequality they all match each other, so they are counted without comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from hingeline.llm.arrays import (
    matrix_to_lists,
    pack_binary,
    unpack_binary,
    unpack_lists,
)
from hingeline.llm.binary_codes import LEFT, RIGHT, Codes, Quantizer
from hingeline.llm.checkpoints import checkpoint
from hingeline.llm.components import (
    assign_bucket_leaders,
    connected_components,
    local_components,
    relabel,
)
from hingeline.llm.documents import Columns, map_batches, deduplicate_by_id
from hingeline.operators.distribution import TileSide, repartition_by_keys, tiles

MIN_CELL_BITS = 4
EXACT_VALUES_PER_BATCH = 1 << 20
# Prevents rounding errors from assigning a vector to a core when it is just below the threshold.
CORE_TOLERANCE = 1e-9

VALID_VECTOR_FILTER = (
    "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
)
INDEX_SCHEMA = (
    "id long, copies long, vector array<double>, dimension int, cells array<long>,"
    " signs_0 binary, factor_0 float, signs_1 binary, factor_1 float"
)
TILE_KEYS = ["bucket", "_left", "_right"]
CANDIDATE_SCHEMA = (
    "bucket long, _left long, _right long, table int, id long, stray boolean, side long"
)


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and recall settings for near-duplicate search.

    Attributes:
        min_cosine: Minimum cosine similarity for two vectors to be linked.
        miss_rate: Probability that a pair exactly at the threshold shares no cell.
        confidence: Number of standard deviations an estimate must fall below the threshold for the
            pair to be pruned. At 5, about three in ten million pairs at the threshold are missed.
        cell_vectors: Target number of vectors per cell.
        seed: Random seed for the hyperplanes and rotations.
    """

    min_cosine: float = 0.9
    miss_rate: float = 1e-4
    confidence: float = 5.0
    cell_vectors: int = 512
    seed: int = 0
    _quantizers: dict[int, Quantizer] = field(
        default_factory=dict, init=False, compare=False
    )

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.miss_rate < 1):
            raise ValueError("min_cosine and miss_rate lie between 0 and 1")

    @property
    def crowd(self) -> int:
        """The size at which a cell is considered oversized and split into multiple tiles."""
        return 2 * self.cell_vectors

    def layout(self, n_vectors: int) -> tuple[int, int]:
        """Return the table count and hyperplanes per table, meeting ``miss_rate`` at any size."""
        bits = max(MIN_CELL_BITS, (n_vectors // self.cell_vectors).bit_length())
        collision_prob = (1 - math.acos(self.min_cosine) / math.pi) ** bits
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob)), bits

    def quantizer(self, dimension: int) -> Quantizer:
        """Return the quantizer for ``dimension``, cached per task."""
        if dimension not in self._quantizers:
            self._quantizers[dimension] = Quantizer(dimension, self.seed)
        return self._quantizers[dimension]


def find_embedding_duplicates(
    embeddings: DataFrame,
    config: CosineSearchConfig = CosineSearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Cosine similarity is computed in double precision, and no pair below the threshold is linked.
    ``n_links`` counts direct links, including exact duplicates. Each component is identified by
    its smallest id, and that vector is kept. Vectors that are null, empty or zero, or contain a
    null or non-finite value, are never linked, nor are vectors of different dimensions. Null and
    duplicate ids are handled by :func:`deduplicate_by_id`. Empty input returns no rows.
    """
    vectors = embeddings.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    vectors = deduplicate_by_id(vectors, "id", "vector")
    valid = vectors.where(VALID_VECTOR_FILTER)
    distinct = valid.groupBy("vector").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    index = _build_index(checkpoint(distinct, "distinct-vectors"), config)

    members = index.select("*", posexplode("cells").alias("table", "cell")).withColumn(
        "bucket", xxhash64("dimension", "table", "cell")
    )
    oversized = assign_bucket_leaders(members.select("bucket", "id"), config.crowd)
    cores = _assign_cores(oversized, index, config)
    candidates = _find_candidates(members, oversized, cores, config)
    matches = _verify_candidates(
        candidates.join(index, "id").join(cores, "id", "left"), config
    )

    weighted = cores.join(index.select("id", "copies"), "id")
    totals = checkpoint(
        weighted.groupBy("core").agg(F.sum("copies").alias("total")), "core-sizes"
    )
    n_links = (
        matches.select("id", "n_links")
        .union(weighted.join(totals, "core").selectExpr("id", "total - copies"))
        .union(index.where("copies > 1").selectExpr("id", "copies - 1"))
        .groupBy(col("id").alias("owner"))
        .agg(F.sum("n_links").alias("n_links"))
    )
    components = connected_components(matches.select("id", "root").union(cores))
    linked = relabel(
        n_links.withColumn("component_id", col("owner")), "component_id", components
    )

    canonical = index.where("copies > 1").select("vector", col("id").alias("owner"))
    duplicates = valid.join(canonical, "vector").select("id", "owner")
    return (
        relabel(vectors.selectExpr("id AS vec_id", "id AS owner"), "owner", duplicates)
        .join(checkpoint(linked, "linked-vectors"), "owner", "left")
        .select(
            "vec_id", coalesce("n_links", lit(0)), coalesce("component_id", "vec_id")
        )
        .toDF("vec_id", "n_links", "component_id")
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _build_index(distinct: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Add each vector's cell per hash table, and its binary code and correction factor per side."""
    n_tables, bits = config.layout(distinct.count())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for dimension, rows in _group_by_dimension(batches, "vector"):
            vectors, norms = _scale_vectors(rows["vector"])
            rng = np.random.default_rng([config.seed, dimension, bits])
            hashes = vectors @ rng.standard_normal((dimension, n_tables * bits)) > 0
            columns = {name: rows[name] for name in rows.column_names}
            columns["dimension"] = np.full(len(rows), dimension)
            columns["cells"] = matrix_to_lists(
                hashes.reshape(-1, n_tables, bits) @ 2 ** np.arange(bits)
            )
            for side in (LEFT, RIGHT):
                signs, factors = config.quantizer(dimension).encode(
                    vectors / norms[:, None], side
                )
                offsets = np.arange(len(rows) + 1) * signs.shape[1]
                columns[f"signs_{side}"] = pack_binary(signs.ravel(), offsets)
                columns[f"factor_{side}"] = factors
            yield columns

    return checkpoint(map_batches(distinct, encode, INDEX_SCHEMA), "vector-index")


def _assign_cores(
    oversized: DataFrame, index: DataFrame, config: CosineSearchConfig
) -> DataFrame:
    """Return ``id`` and ``core`` for vectors close to their most central bucket leader."""
    threshold = math.sqrt((1 + config.min_cosine) / 2) + CORE_TOLERANCE

    def filter_core_members(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, rows in _group_by_dimension(batches, "vector"):
            idx = np.arange(len(rows))
            yield rows.filter(
                _cosine_similarities(rows["vector"], idx, rows["centre"], idx)
                >= threshold
            )

    leaders = oversized.groupBy("id").agg(
        F.max(struct("reach", "leader"))["leader"].alias("core")
    )
    vectors = index.select("id", "vector")
    pairs = leaders.join(vectors, "id").join(vectors.toDF("core", "centre"), "core")
    return checkpoint(
        map_batches(pairs, filter_core_members, "id long, core long"), "cores"
    )


def _find_candidates(
    members: DataFrame,
    oversized: DataFrame,
    cores: DataFrame,
    config: CosineSearchConfig,
) -> DataFrame:
    """Return the vectors that belong to a candidate pair, for each tile and side.

    The ``stray`` column flags cell members outside the core of the cell's leader. Only these go on
    the left side, so the tile count grows linearly rather than quadratically with core size.
    """

    def filter_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        candidates = []
        for side, (rows, idx) in enumerate(
            zip((left, right), _find_candidate_pairs(left, right, config))
        ):
            rows = rows.select([*TILE_KEYS, "table", "id", "stray"]).take(
                np.unique(idx)
            )
            candidates.append(rows.append_column("side", [np.full(len(rows), side)]))
        return pa.concat_tables(candidates)

    core_members = oversized.join(cores, "id").where("leader = core")
    core_cells = core_members.groupBy("id", "core").agg(
        collect_list("bucket").alias("homes")
    )
    non_core = ~coalesce(array_contains("homes", col("bucket")), lit(False))
    flagged = members.join(
        checkpoint(core_cells, "core-cells"), "id", "left"
    ).withColumn("stray", non_core)
    base_cols = ["bucket", "table", "dimension", "id", "core", "stray"]
    left, right = (
        TileSide(
            rows.select(*base_cols, f"signs_{side}", f"factor_{side}"),
            ["id"],
            config.crowd,
        )
        for side, rows in enumerate((flagged.where("stray"), flagged))
    )
    return tiles(left, right, "bucket").applyInArrow(filter_tile, CANDIDATE_SCHEMA)


def _verify_candidates(candidates: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Verify pairs per tile, returning each match's link count and smallest connected id."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.equal(tile["side"], side)) for side in (LEFT, RIGHT)
        )
        left_idx, right_idx = _find_candidate_pairs(left, right, config)
        left_cells, right_cells = (
            unpack_lists(rows["cells"])[0].reshape(len(rows), -1)
            for rows in (left, right)
        )
        for prev_table in range(tile["table"][0].as_py()):
            no_collision = (
                left_cells[left_idx, prev_table] != right_cells[right_idx, prev_table]
            )
            left_idx, right_idx = left_idx[no_collision], right_idx[no_collision]
        is_match = (
            _cosine_similarities(left["vector"], left_idx, right["vector"], right_idx)
            >= config.min_cosine
        )
        ids, copies = (
            np.stack(
                [
                    left[name].to_numpy()[left_idx[is_match]],
                    right[name].to_numpy()[right_idx[is_match]],
                ]
            )
            for name in ("id", "copies")
        )
        linked_ids, roots = local_components(*ids)
        n_links = np.zeros(len(linked_ids), np.int64)
        np.add.at(n_links, np.searchsorted(linked_ids, ids), copies[::-1])
        return pa.table({"id": linked_ids, "n_links": n_links, "root": roots})

    tiled = repartition_by_keys(candidates, *TILE_KEYS).groupBy(*TILE_KEYS)
    return checkpoint(
        tiled.applyInArrow(verify_tile, "id long, n_links long, root long"),
        "vector-links",
    )


def _find_candidate_pairs(
    left: pa.Table, right: pa.Table, config: CosineSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return row indices of the pairs that pass the binary code filter, once per unordered pair."""
    if not (len(left) and len(right)):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    quantizer = config.quantizer(left["dimension"][0].as_py())
    codes = _read_codes(left, LEFT), _read_codes(right, RIGHT)
    margins = config.confidence * quantizer.deviations(*codes, config.min_cosine)
    left_idx, right_idx = np.nonzero(
        quantizer.estimates(*codes) + margins >= config.min_cosine
    )
    same_core = pc.equal(
        left["core"].take(left_idx), right["core"].take(right_idx)
    ).fill_null(False)
    in_order = left["id"].to_numpy()[left_idx] < right["id"].to_numpy()[right_idx]
    is_candidate = ~same_core.to_numpy() & (
        in_order | ~right["stray"].to_numpy()[right_idx]
    )
    return left_idx[is_candidate], right_idx[is_candidate]


def _read_codes(rows: pa.Table, side: int) -> Codes:
    signs, _ = unpack_binary(rows[f"signs_{side}"].combine_chunks())
    return Codes(signs.reshape(len(rows), -1), rows[f"factor_{side}"].to_numpy())


def _cosine_similarities(
    left: pa.Array, left_idx: np.ndarray, right: pa.Array, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the exact cosine similarity for each pair of row indices."""
    (left_vecs, left_norms), (right_vecs, right_norms) = _scale_vectors(
        left
    ), _scale_vectors(right)
    n_batches = 1 + len(left_idx) * left_vecs.shape[1] // EXACT_VALUES_PER_BATCH
    batches = zip(
        np.array_split(left_idx, n_batches), np.array_split(right_idx, n_batches)
    )
    dot_products = np.concatenate(
        [np.vecdot(left_vecs[a], right_vecs[b]) for a, b in batches]
    )
    return dot_products / (left_norms[left_idx] * right_norms[right_idx])


def _scale_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaled by powers of two to avoid overflow."""
    vectors = unpack_lists(column)[0].reshape(len(column), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lengths = batch[column].value_lengths()
        yield from (
            (n, batch.filter(pc.equal(lengths, n)))
            for n in lengths.unique().to_pylist()
        )
