"""Distributed connected components by iterative graph contraction.

Each task reduces its partition of the edges to star graphs. Every node is then merged into its
centre with the lowest hash, which shrinks even a long chain by a constant factor (based on
Łącki et al., "Connected Components at Scale via Local Contractions", 2018). The edges of a
high-degree node are aggregated within each task, and adaptive query execution handles the join
skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, struct, xxhash64

from tillhouse.sources.scratch import materialize
from tillhouse.sources.workers import map_batches


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another by the edges ``(a, b)``.

    A component is labelled by its smallest node. The graph is contracted until no edges remain.
    Each iteration partitions the edges across tasks, with at most about ``links_per_task`` each.
    """
    return _compute_components(links, links_per_task, depth=0)


def with_components(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    """Add the ``component`` of the column ``node``, defaulting to the node itself if isolated."""
    joined_df = rows.join(components.withColumnRenamed("node", node), node, "left")
    return joined_df.withColumn("component", coalesce("component", node))


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``(left, right)`` pair using vectorized union-find.

    In both the input and the output, each label is the smallest index in its set.
    """
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
    return labels


def _compute_components(links: DataFrame, links_per_task: int, depth: int) -> DataFrame:
    canonical_df = links.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    links = materialize(canonical_df.filter("a < b").distinct())
    stars_df = _compute_local_components(links, links_per_task)
    rank = struct(xxhash64("centre", lit(depth)).alias("rank"), "centre")
    has_conflict = (F.min("centre") < F.max("centre")).alias("contested")
    assignments_df = materialize(
        stars_df.groupBy("node").agg(F.min(rank).centre.alias("hub"), has_conflict)
    )
    hubs_df = assignments_df.drop("contested")
    if assignments_df.filter("contested").isEmpty():
        return hubs_df.toDF("node", "component")
    contracted_df = stars_df.join(hubs_df.toDF("node", "a"), "node").join(
        hubs_df.toDF("centre", "b"), "centre"
    )
    # The smallest node of a component is the centre of all its stars, so it survives contraction.
    labelled_df = with_components(
        hubs_df, _compute_components(contracted_df, links_per_task, depth + 1), "hub"
    )
    return materialize(labelled_df.select("node", "component"))


def _compute_local_components(links: DataFrame, links_per_task: int) -> DataFrame:
    """Map each ``node`` to its ``centre``, the smallest node reachable within each partition."""
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(2, parallelism, math.ceil(links.count() / links_per_task))
    # Range partitioning co-locates a node's edges to smaller nodes, unless they exceed a partition.
    partitioned_df = links.repartitionByRange(n_partitions, "b", "a")
    return materialize(
        map_batches(partitioned_df, _union_find_partition, "node long, centre long")
    )


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, endpoints = np.unique(
            np.hstack(edge_arrays).astype(np.int64), return_inverse=True
        )
        labels = merge_labels(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "centre": nodes[labels]})
