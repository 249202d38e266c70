"""Distributed connected components and bucket leader selection, without collecting any group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct

from hingeline.llm.checkpoints import checkpoint


def connected_components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest id it is connected to.

    ``links`` is an edge list with two id columns; ``known`` is a previous result to extend. Each
    iteration points every node at its smallest neighbour with a lower id, resolves roots by pointer
    jumping, and relabels the edges with those roots. Every two iterations at least halve the number
    of nodes with edges. High-degree nodes are handled by partial aggregation, so adjacency lists
    are never collected.
    """
    edges = links.toDF("node", "component")
    labels = known
    while True:
        if labels is not None:
            edges = relabel(relabel(edges, "node", labels), "component", labels)
        endpoints = greatest("node", "component"), least("node", "component")
        edges = (
            edges.where("node != component")
            .select(*endpoints)
            .toDF("node", "component")
        )
        edges = checkpoint(edges.distinct(), "links")
        if edges.isEmpty():
            return edges if labels is None else labels
        parents = edges.groupBy("node").agg(F.min("component").alias("component"))
        roots = _resolve_roots(checkpoint(parents, "parents"))
        if labels is not None:
            roots = checkpoint(
                relabel(labels, "component", roots).union(roots), "components"
            )
        labels = roots


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their component ids, leaving unmatched ids unchanged."""
    joined = df.join(
        components.toDF("_node", "_root"), col(column) == col("_node"), "left"
    )
    return joined.withColumn(column, coalesce("_root", column)).drop("_node", "_root")


def assign_bucket_leaders(members: DataFrame, min_size: int) -> DataFrame:
    """Keep the buckets with at least ``min_size`` members and add each bucket's ``leader``.

    ``members`` has ``bucket`` and ``id`` columns. The leader is the member with the highest
    ``reach``, the total size of the buckets it belongs to. Among near duplicates, this selects a
    central member, and the same one in most of their buckets.
    """
    sizes = members.groupBy("bucket").count().where(col("count") >= min_size)
    # Spark's skew join optimisation only applies if neither side comes directly from an aggregation.
    eligible = checkpoint(
        members.join(checkpoint(sizes, "bucket-sizes"), "bucket"), "buckets"
    )
    scores = eligible.groupBy("id").agg(F.sum("count").alias("reach"))
    best = F.max(struct("reach", col("id").alias("leader"))).alias("best")
    leaders = (
        eligible.join(scores, "id")
        .groupBy("bucket")
        .agg(best)
        .select("bucket", "best.*")
    )
    return eligible.drop("count").join(checkpoint(leaders, "bucket-leaders"), "bucket")


def local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids of an in-memory edge list and the smallest id connected to each."""
    ids, edges = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
    return ids, ids[roots]


def _resolve_roots(parents: DataFrame) -> DataFrame:
    while True:
        updated = relabel(
            parents.withColumn("parent", col("component")), "component", parents
        )
        updated = checkpoint(updated, "parents")
        parents = updated.drop("parent")
        if updated.where("parent != component").isEmpty():
            return parents
