"""Find connected components within groups of any size without materializing all pairs.

Groups are hash-partitioned into blocks of bounded weight, and each task emits only the edges that
merge clusters not already known to be connected. Large groups take three passes:

1. Process each member in a few of its large groups, which links most near duplicates cheaply.
2. Repartition all groups with a different salt and process them.
3. Compare members still outside a large group's main cluster with the rest of that group, one
   pair of blocks at a time.

No link is missed, and no single task has to hold an entire large group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from carryover.llm.tasks import map_groups
from carryover.operators.components import connected_components
from carryover.operators.skew import skew_join
from carryover.runtime.scratch import materialize

# Takes a tile and returns a predicate mapping (row index, candidate indices) to a mask of links.
LinkPredicateFactory = Callable[
    [pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]
]

_TILE_KEY = ("group", "row", "column")
_EDGES_PER_BATCH = 50_000
_INITIAL_LARGE_GROUPS = 4
# For pairwise comparison, blocks grow by up to this factor to keep a group to this many blocks.
_BLOCK_GROWTH_FACTOR = 16


def cluster_within_groups(
    members: DataFrame,
    items: DataFrame,
    link_test: LinkPredicateFactory,
    block_weight: float,
) -> DataFrame:
    """Return one row per linked member, with its id as `node` and its cluster `label`.

    `members` has the columns `group`, `id`, `weight` and `group_weight`. An id may belong to
    several groups, in which case its clusters in those groups are merged. `items` has `id` and
    the columns that `link_test` reads. Each pass joins these only to the members it processes.
    """

    def find_spanning_edges(tiled: DataFrame) -> DataFrame:
        tiles = tiled.select(*_TILE_KEY, "label", *items.columns).drop("id")
        return map_groups(
            tiles,
            _TILE_KEY,
            partial(_spanning_forest_batches, link_test),
            "a bigint, b bigint",
        )

    def assign_blocks(df: DataFrame, pass_number: int) -> DataFrame:
        n_blocks = ceil(col("group_weight") / block_weight)
        block = pmod(xxhash64("group", "id", lit(pass_number)), n_blocks)
        return df.withColumns({"row": lit(pass_number), "column": block}).join(
            items, "id"
        )

    def merge_clusters(tiled: DataFrame, labels: DataFrame) -> DataFrame:
        return connected_components(
            find_spanning_edges(tiled).union(labels.select("node", "label"))
        )

    large_groups = members.filter(col("group_weight") > block_weight)
    if large_groups.isEmpty():
        return connected_components(
            find_spanning_edges(assign_blocks(_attach_labels(members), 1))
        )

    group_rank = row_number().over(Window.partitionBy("id").orderBy("group"))
    initial_members = large_groups.withColumn("turn", group_rank).filter(
        col("turn") <= _INITIAL_LARGE_GROUPS
    )
    labels = connected_components(
        find_spanning_edges(assign_blocks(_attach_labels(initial_members), 1))
    )
    labels = merge_clusters(assign_blocks(_attach_labels(members, labels), 2), labels)
    merged_groups = materialize(
        _merge_groups_by_main_cluster(materialize(_attach_labels(large_groups, labels)))
    )
    return merge_clusters(
        _build_comparison_tiles(merged_groups, items, block_weight), labels
    )


def join_per_group(members: DataFrame, per_group: DataFrame, *key: str) -> DataFrame:
    """Join each member to its group's row without sending a large group to a single task.

    `per_group` is materialized first because Spark can split a skewed join against a table, but
    not against an aggregate. Groups larger than a whole partition are not shuffled at all.
    """
    return skew_join(members, materialize(per_group), key)


def _attach_labels(members: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Add each member's cluster `label`, defaulting to its own id if it is not linked yet."""
    if labels is None:
        return members.withColumn("label", col("id"))
    labelled = members.join(labels.withColumnRenamed("node", "id"), "id", "left")
    return labelled.withColumn("label", coalesce("label", "id"))


def _merge_groups_by_main_cluster(members: DataFrame) -> DataFrame:
    """Merge groups with the same main (highest-weight) cluster, keyed by that cluster's label.

    Near duplicates share many groups, so the same comparisons against members of other clusters
    would otherwise be repeated in each group.
    """
    clusters = materialize(
        members.groupBy("group", "label").agg(F.sum("weight").alias("weight"))
    )
    main_clusters = clusters.groupBy("group").agg(
        F.max(struct("weight", "label")).label.alias("main")
    )
    other_clusters = join_per_group(
        clusters.drop("weight"), main_clusters, "group"
    ).filter("label != main")
    other_members = join_per_group(members, other_clusters, "group", "label")
    columns = ("id", "label", "weight")
    members_by_cluster = members.selectExpr("label AS group", *columns)
    return members_by_cluster.union(other_members.select("main", *columns)).distinct()


def _build_comparison_tiles(
    merged_groups: DataFrame, items: DataFrame, block_weight: float
) -> DataFrame:
    """Replicate members into one tile per block pair, skipping pairs within the main cluster.

    Blocks of members outside the main cluster are numbered first, from 0 to `n_outer - 1`.
    """

    def count_blocks(condition: Column) -> Column:
        target_size = greatest(
            F.sum("weight") / _BLOCK_GROWTH_FACTOR, lit(block_weight)
        )
        size = least(target_size, lit(_BLOCK_GROWTH_FACTOR * block_weight))
        weight = F.sum(when(condition, col("weight")))
        return least(ceil(weight / size), count_if(condition))

    in_main_cluster = col("label") == col("group")
    block_counts = (
        merged_groups.groupBy("group")
        .agg(
            count_blocks(~in_main_cluster).alias("n_outer"),
            count_blocks(in_main_cluster).alias("n_inner"),
        )
        .filter("n_outer > 0")
    )
    n_outer = col("n_outer")
    id_hash = xxhash64("id")
    block = when(in_main_cluster, n_outer + pmod(id_hash, "n_inner")).otherwise(
        pmod(id_hash, n_outer)
    )
    n_paired_blocks = when(in_main_cluster, n_outer).otherwise(n_outer + col("n_inner"))
    return (
        join_per_group(merged_groups, block_counts, "group")
        .join(items, "id")
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"row": least(block, "partner"), "column": greatest(block, "partner")}
        )
    )


def _spanning_forest_batches(
    link_test: LinkPredicateFactory, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = (edge for tile in tiles for edge in _spanning_forest_edges(tile, link_test))
    while batch := list(islice(edges, _EDGES_PER_BATCH)):
        yield pa.record_batch(list(np.array(batch, np.int64).T), names=["a", "b"])


def _spanning_forest_edges(
    tile: pa.RecordBatch, link_test: LinkPredicateFactory
) -> Iterator[tuple[int, int]]:
    """Yield a tile's spanning forest edges as label pairs, skipping same-cluster comparisons."""
    labels = tile["label"].to_numpy().copy()
    is_linked = None
    for row in range(len(labels) - 1):
        candidates = row + np.flatnonzero(labels[row:] != labels[row])
        if not candidates.size:
            return
        is_linked = is_linked or link_test(tile)
        for linked_label in set(
            labels[candidates[is_linked(row, candidates)]].tolist()
        ):
            yield labels[row], linked_label
            labels[labels == linked_label] = labels[row]
