"""Connected components of a sparse graph, computed by per-partition graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array, struct

from carryover.operators.skew import skew_join
from carryover.runtime.scratch import materialize, materialize_result


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return each `node` of the edge list (`a`, `b`) with the `label` of its component.

    Each iteration hash-partitions the edges by both endpoints into tasks of bounded size, so
    high-degree nodes don't cause skew. A task contracts each local component into one root, and a
    node assigned several roots links them for the next iteration. Roots are chosen in hash order,
    which shrinks even a chain of ascending ids by a constant factor per iteration.
    """
    return materialize_result(
        edges.sparkSession, lambda: _contract_graph(edges, edges_per_task)
    )


def _contract_graph(edges: DataFrame, edges_per_task: int) -> DataFrame:
    levels = []
    while True:
        edges = materialize(edges.select("a", "b").distinct())
        n_partitions = math.ceil(edges.count() / edges_per_task)
        if n_partitions <= 1:
            break
        roots = materialize(
            _label_local_components(edges.repartition(n_partitions, "a", "b"))
            .groupBy("node")
            .agg(sort_array(collect_set(struct("rank", "label"))).alias("roots"))
            .selectExpr("node", "roots[0].label AS label", "roots.label AS roots")
        )
        levels.append(roots.select("node", "label"))
        edges = roots.selectExpr("label AS a", "explode(roots) AS b").filter("a != b")

    labels = _label_local_components(edges.coalesce(1)).select("node", "label")
    for level in reversed(levels):
        parent_labels = materialize(labels.selectExpr("node AS label", "label AS top"))
        joined_df = skew_join(level, parent_labels, ["label"], "left")
        labels = joined_df.selectExpr("node", "coalesce(top, label) AS label")
    return labels


def _label_local_components(edges: DataFrame) -> DataFrame:
    """Label each node with the lowest-`rank` node reachable from it within the same partition."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if not edge_arrays:
            return
        endpoints = np.concatenate(edge_arrays).ravel()

        # Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers.
        hashes = endpoints.astype(np.uint64)
        hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        hashes = (hashes ^ (hashes >> np.uint64(31))).astype(np.int64)
        ranks, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )

        parent = np.arange(len(ranks))
        left, right = node_indices.reshape(-1, 2).T
        while (left != right).any():
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            left, right = parent[left], parent[right]

        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {"node": nodes, "label": nodes[parent], "rank": ranks[parent]}
        )

    return edges.mapInArrow(label_partition, "node bigint, label bigint, rank bigint")
