"""Reports on owner and crosswalk coverage of the staged feeds, and on unmatched records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    flatten,
    isnotnull,
    sort_array,
)

from carryover.functions.amounts import effective_amount, total
from carryover.functions.times import has_unparseable_validity
from carryover.model import Feed
from carryover.operators.frames import union_feeds
from carryover.operators.lookups import (
    get_keyed_owners,
    get_crosswalk,
    count_routes_per_key,
    get_usable_mappings,
)
from carryover.operators.skew import broadcast_if_small
from carryover.sources.warehouse import Warehouse


def feed_drop_funnel(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count staged records by their first drop reason, or as `kept` if none applies.

    `n_output` is the number of sub-balances that the kept records would produce. Records are
    pre-aggregated to a few rows per legacy key before the join with the owners.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    outcome = expr("""CASE WHEN bad_time THEN 'bad_time'
                WHEN n_routes IS NULL THEN 'no_owner'
                WHEN n_routes = 0 THEN 'no_group'
                WHEN n_mappings IS NULL THEN 'unmapped'
                WHEN n_mappings = 0 THEN 'filtered'
                ELSE 'kept' END""")

    def build_funnel(feed: Feed) -> DataFrame:
        all_codes = get_crosswalk(warehouse, feed).selectExpr(feed.code, "0 AS usable")
        usable_codes = get_usable_mappings(warehouse, feed).selectExpr(
            feed.code, "1 AS usable"
        )
        mapping_counts = (
            all_codes.union(usable_codes)
            .groupBy(feed.code)
            .agg(F.sum("usable").alias("n_mappings"))
        )
        return (
            warehouse[feed.table]
            .withColumn("bad_time", has_unparseable_validity())
            .join(broadcast_if_small(mapping_counts), feed.code, "left")
            .groupBy(feed.owner_key, "shard", "bad_time", "n_mappings")
            .agg(count("*").alias("n"))
            .join(count_routes_per_key(warehouse, feed), feed.owner_key, "left")
            .withColumn("outcome", outcome)
            .groupBy("shard", "outcome")
            .agg(
                F.sum("n").alias("n_records"),
                count_distinct(feed.owner_key).alias("n_keys"),
                expr(
                    "sum(if(outcome = 'kept', n * n_routes * n_mappings, 0)) AS n_output"
                ),
            )
        )

    return union_feeds(build_funnel)


def unmapped_legacy_codes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the staged codes with no resource mapping, with the affected counts and total amount."""
    warehouse = Warehouse(spark, data_dir, store_dir)

    def find_unmapped_codes(feed: Feed) -> DataFrame:
        mapped_codes = (
            get_crosswalk(warehouse, feed)
            .filter("brm_id IS NOT NULL")
            .select(feed.code)
        )
        return (
            warehouse[feed.table]
            .filter(isnotnull(feed.code))
            .join(broadcast_if_small(mapped_codes), feed.code, "anti")
            .groupBy(col(feed.code).alias("legacy_id"))
            .agg(
                count("*").alias("n_records"),
                count_distinct(feed.owner_key).alias("n_keys"),
                total(effective_amount(feed), 4).alias("total_amount"),
                F.min("staged_at").alias("first_staged_at"),
                F.max("staged_at").alias("last_staged_at"),
            )
        )

    return union_feeds(find_unmapped_codes)


def orphan_legacy_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List staged accounts and subscribers with no matching group, as `no_owner` or `no_group`."""
    warehouse = Warehouse(spark, data_dir, store_dir)

    def find_orphan_keys(feed: Feed) -> DataFrame:
        return (
            warehouse[feed.table]
            .filter(isnotnull(feed.owner_key))
            .groupBy(feed.owner_key)
            .agg(
                count("*").alias("n_records"),
                F.max("staged_at").alias("last_staged_at"),
            )
            .join(count_routes_per_key(warehouse, feed), feed.owner_key, "left")
            .filter("coalesce(n_routes, 0) = 0")
            .selectExpr(
                f"{feed.owner_key} AS legacy_key",
                "if(n_routes IS NULL, 'no_owner', 'no_group') AS reason",
                "n_records",
                "last_staged_at",
            )
        )

    return union_feeds(find_orphan_keys)


def ambiguous_access_codes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the legacy keys with multiple owners, whose balances would be duplicated per owner."""
    owners = get_keyed_owners(Warehouse(spark, data_dir, store_dir)["balance_owners"])
    return (
        owners.groupBy("kind", "legacy_key", "access_code")
        .agg(count("*").alias("n_owners"), collect_set("obj_id0").alias("ids"))
        .groupBy("kind", "legacy_key")
        .agg(
            F.sum("n_owners").alias("n_owners"),
            count("*").alias("n_spellings"),
            sort_array(array_distinct(flatten(collect_list("ids")))).alias("group_ids"),
        )
        .filter("n_owners > 1")
    )
