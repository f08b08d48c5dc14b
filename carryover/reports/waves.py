"""Find the balance groups that must migrate together and distribute them across cutover waves."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, when

from carryover.model import SUB_BALANCES, Tables
from carryover.operators.components import connected_components
from carryover.operators.lookups import get_keyed_owners
from carryover.operators.skew import skew_join
from carryover.runtime.scratch import materialize
from carryover.sources.warehouse import Warehouse

# A unit is heavy if its weight exceeds 1/N of the total, so there are fewer than N heavy units.
# Each wave ends up within one light unit of its target, so waves that receive light units differ
# by at most 0.5% of the total weight.
_HEAVY_UNIT_DIVISOR = 400
# Number of hash buckets for light units. Each bucket's running sum is computed by a single task.
_NUM_BUCKETS = 1024


def migration_units(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign each balance group to a migration unit.

    A unit is a connected component of groups linked by shared accounts or legacy keys. Its id is
    its smallest group id.
    """
    return assign_migration_units(Warehouse(spark, data_dir, store_dir))


def plan_cutover_waves(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    n_waves: int = 4,
) -> DataFrame:
    """Assign each migration unit to a wave so that the waves have roughly equal weight.

    A unit's weight is its number of groups plus sub-balances. The few heavy units are assigned
    greedily, largest first, to the least loaded wave. The light units are then split by cumulative
    weight into ranges that bring each wave up to a common target.
    """
    units = materialize(_compute_unit_weights(Warehouse(spark, data_dir, store_dir)))
    total_weight = units.agg(F.sum("weight")).first()[0] or 0
    is_heavy = col("weight") * _HEAVY_UNIT_DIVISOR > total_weight
    heavy_units, wave_loads = _assign_heavy_units(units.filter(is_heavy), n_waves)
    light_units = _assign_light_units(
        units.filter(~is_heavy), _compute_wave_deficits(wave_loads, total_weight)
    )
    return light_units.union(heavy_units)


def assign_migration_units(tables: Tables) -> DataFrame:
    """Return `obj_id0`, `unit_id` and `unit_size` for every balance group.

    Each account's groups are first collapsed into one node, identified by the smallest group id.
    Connected components then only has to process the few edges from shared legacy keys.
    """
    group_nodes = materialize(_build_account_nodes(tables["balance_groups"]))
    labels = connected_components(
        _build_edges_by_key(tables["balance_owners"], group_nodes)
    )
    node_sizes = group_nodes.filter("obj_id0 = node").select("node", "size")
    units = (
        labels.join(node_sizes, "node")
        .groupBy("label")
        .agg(F.min("node").alias("unit_id"), F.sum("size").alias("unit_size"))
    )
    node_units = skew_join(labels, units, ["label"])
    return skew_join(group_nodes, node_units, ["node"], "left").selectExpr(
        "obj_id0",
        "coalesce(unit_id, node) AS unit_id",
        "coalesce(unit_size, size) AS unit_size",
    )


def _build_account_nodes(groups: DataFrame) -> DataFrame:
    accounts = groups.groupBy("account_obj_id0").agg(
        F.min("poid_id0").alias("node"), count("*").alias("size")
    )
    return skew_join(groups, accounts, ["account_obj_id0"], "left").selectExpr(
        "poid_id0 AS obj_id0",
        "coalesce(node, poid_id0) AS node",
        "coalesce(size, 1) AS size",
    )


def _build_edges_by_key(owners: DataFrame, group_nodes: DataFrame) -> DataFrame:
    """Link each node to the smallest node with the same legacy key, avoiding all-pairs edges."""
    key_cols = ["kind", "legacy_key"]
    key_nodes = materialize(
        get_keyed_owners(owners).join(group_nodes, "obj_id0").select(*key_cols, "node")
    )
    node_bounds = key_nodes.groupBy(*key_cols).agg(
        F.min("node").alias("a"), F.max("node").alias("largest")
    )
    edges = skew_join(key_nodes, node_bounds.filter("a < largest"), key_cols)
    return edges.filter("a < node").selectExpr("a", "node AS b")


def _compute_unit_weights(tables: Tables) -> DataFrame:
    row_counts = tables[SUB_BALANCES.table].groupBy("obj_id0").count()
    with_counts = assign_migration_units(tables).join(row_counts, "obj_id0", "left")
    return with_counts.groupBy("unit_id").agg(
        expr("sum(1 + coalesce(count, 0)) AS weight")
    )


def _assign_heavy_units(
    heavy_units: DataFrame, n_waves: int
) -> tuple[DataFrame, list[int]]:
    """Return the heavy units with a `wave` column, and the resulting load of each wave."""
    wave_loads = [0] * n_waves
    wave_unit_ids: list[list[int]] = [[] for _ in wave_loads]
    for unit in heavy_units.orderBy(desc("weight"), "unit_id").take(
        _HEAVY_UNIT_DIVISOR
    ):
        least_loaded = wave_loads.index(min(wave_loads))
        wave_loads[least_loaded] += unit.weight
        wave_unit_ids[least_loaded].append(unit.unit_id)
    wave_exprs = (
        when(col("unit_id").isin(ids), wave)
        for wave, ids in enumerate(wave_unit_ids, 1)
    )
    return heavy_units.withColumn("wave", coalesce(*wave_exprs)), wave_loads


def _assign_light_units(
    light_units: DataFrame, wave_deficits: Sequence[int]
) -> DataFrame:
    """Assign each light unit a `wave` by its cumulative weight, ordered by bucket and unit id."""
    bucketed = light_units.withColumn(
        "bucket", expr(f"pmod(hash(unit_id), {_NUM_BUCKETS})")
    )
    bucket_weights = dict(bucketed.groupBy("bucket").sum("weight").collect())
    offsets = accumulate(
        (bucket_weights.get(bucket, 0) for bucket in range(_NUM_BUCKETS)), initial=0
    )
    bucket_offset = expr(f"array({', '.join(map(str, offsets))})[bucket]")
    running_weight = bucket_offset + F.sum("weight").over(
        Window.partitionBy("bucket").orderBy("unit_id")
    )
    cutoff_flags = (
        (running_weight > cutoff).cast("int")
        for cutoff in accumulate(wave_deficits[:-1])
    )
    return bucketed.select("unit_id", "weight", sum(cutoff_flags, lit(1)).alias("wave"))


def _compute_wave_deficits(wave_loads: Sequence[int], total_weight: int) -> list[int]:
    """Return the weight each wave needs to reach the common target, or 0 if it is above it."""
    remaining_loads = sorted(wave_loads)
    while remaining_loads[-1] * len(remaining_loads) > total_weight:
        total_weight -= remaining_loads.pop()
    target_load = -(-total_weight // len(remaining_loads))
    return [max(0, target_load - load) for load in wave_loads]
