"""Random sampling for shallow forests: bin edges, bootstrap samples and per-node feature subsets.

Spark's samplers and random generators are seeded as in MLlib, so the same seed produces the same
forest. The Java API is needed because the equivalent PySpark samplers use different random
sequences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from hingeline.functions.matrices import slices
from hingeline.functions.subtrees import MAX_BINS, features_per_node

BIN_EDGE_SAMPLE_ROWS = 10_000
NODES_PER_DRAW = 400

# (1-based tree number, node number within that tree)
Node = tuple[int, int]


def estimate_bin_edges(
    points_df: DataFrame, width: int, seed: int
) -> list[list[float]]:
    """Estimate each feature's ascending bin edges from quantiles of about 10,000 sampled rows."""
    spark = points_df.sparkSession
    n_rows = points_df.count()
    sample_df = points_df.select("x")
    fraction = min(BIN_EDGE_SAMPLE_ROWS / n_rows, 1.0)
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sample_rdd = sample_df._jdf.javaRDD().sample(False, fraction, sample_seed)
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, sample_df._jdf.schema()),
            spark,
        )

    def compute_edges(group: pa.Table) -> pa.Table:
        edges = _quantile_bin_edges(
            group["value"].to_numpy(), fraction * n_rows, min(MAX_BINS, n_rows)
        )
        return pa.table({"feature": group["feature"][:1], "borders": [edges]})

    values_df = sample_df.select(posexplode("x").alias("feature", "value")).where(
        "value != 0"
    )
    schema = "feature int, borders array<double>"
    edges_by_feature = dict(
        values_df.groupBy("feature").applyInArrow(compute_edges, schema).collect()
    )
    return [edges_by_feature.get(feature, []) for feature in range(width)]


def bootstrap_sample(ids_df: DataFrame, seed: int) -> DataFrame:
    """Repeat each id in the long ``ticket`` column a Poisson(1) number of times, preserving order."""
    spark = ids_df.sparkSession
    jvm_spark = spark._jvm.org.apache.spark
    encoders = jvm_spark.sql.Encoders
    keyed_jdf = ids_df.select(lit(0), "ticket")._jdf
    pair_rdd = getattr(keyed_jdf, "as")(
        encoders.tuple(encoders.INT(), encoders.LONG())
    ).javaRDD()
    sample_rdd = jvm_spark.api.java.JavaPairRDD.fromJavaRDD(pair_rdd).sampleByKey(
        True, {0: 1.0}, seed + 1
    )
    sample_ds = spark._jsparkSession.createDataset(
        sample_rdd.values().rdd(), encoders.LONG()
    )
    return DataFrame(sample_ds.toDF(), spark).toDF("ticket")


class FeatureSampler:
    """Samples the candidate features for each node of a forest, one level at a time."""

    def __init__(self, spark: SparkSession, width: int, seed: int) -> None:
        self._spark = spark
        self._width = width
        self._seeds = spark._jvm.java.util.Random(seed)
        self._turns: dict[Node, int] = {}

    def of_next_level(self, nodes: list[Node]) -> dict[Node, list[int]]:
        """Return a reservoir sample of features for each node, in tie-breaking order."""
        nodes, subset_size = self._as_queued(nodes)[::-1], features_per_node(
            self._width
        )
        self._turns = {node: position for position, node in enumerate(nodes)}
        reservoirs = np.tile(np.arange(subset_size), (len(nodes), 1))
        remaining_features_df = self._spark.range(
            subset_size, self._width, numPartitions=1
        )
        for chunk in slices(len(nodes), NODES_PER_DRAW):
            rand_exprs = ", ".join(
                f"rand({self._seeds.nextLong()}L)" for _ in nodes[chunk]
            )
            for feature, uniforms in remaining_features_df.selectExpr(
                "id", f"array({rand_exprs})"
            ).collect():
                replace_idx = (np.array(uniforms) * (feature + 1)).astype(int)
                reservoirs[chunk][
                    replace_idx[:, None] == np.arange(subset_size)
                ] = feature
        return dict(zip(nodes, reservoirs.tolist()))

    def _as_queued(self, nodes: list[Node]) -> list[Node]:
        """Sort nodes as MLlib queues them: by tree in Scala map order, then by parent visit order."""
        if not self._turns:
            return sorted(nodes)
        scala_map = self._spark._jvm.scala.collection.mutable.HashMap()
        for tree_no in {tree_no for tree_no, _ in self._turns}:
            scala_map.update(tree_no - 1, tree_no)
        tree_order = scala_map.toMap(None).valuesIterator().mkString(" ").split()
        tree_positions = {
            int(tree_no): position for position, tree_no in enumerate(tree_order)
        }

        def sort_key(node: Node) -> tuple[int, int, int]:
            tree_no, node_no = node
            return (
                tree_positions[tree_no],
                self._turns[tree_no, (node_no - 1) // 2],
                node_no,
            )

        return sorted(nodes, key=sort_key)


def _quantile_bin_edges(
    non_zeros: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Return quantile bin edges midway between values, zero-padding the sample to ``expected_size``."""
    values, counts = np.unique(non_zeros, return_counts=True)
    n_zeros = expected_size - len(non_zeros)
    if n_zeros > np.finfo(float).eps * len(non_zeros) * 100:
        idx = values.searchsorted(0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    edge_indices = []
    cumulative_counts = counts.cumsum().tolist()
    target = stride = expected_size / n_bins
    for idx in range(len(midpoints)):
        if abs(cumulative_counts[idx] - target) < abs(
            cumulative_counts[idx + 1] - target
        ):
            edge_indices.append(idx)
            target += stride
    return midpoints[edge_indices]
