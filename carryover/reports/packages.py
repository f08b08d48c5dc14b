"""Reports on each balance group's deals and the credit settings of its packages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from carryover.operators.credit import (
    SETTINGS,
    account_deal_names,
    active_purchases,
    best_profiles,
    join_covering,
    join_matching,
    live_groups,
    package_limits,
)
from carryover.operators.lookups import catalog
from carryover.operators.skew import broadcast_if_small, skew_join
from carryover.sources.warehouse import Warehouse


def active_group_deals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the names of the deals that each active group holds through its account.

    Purchases are deduplicated per account before the join fans them out to the account's groups.
    """
    tables = Warehouse(spark, data_dir, store_dir)
    group_deals = skew_join(
        live_groups(tables), account_deal_names(tables), ["account_obj_id0"]
    )
    return group_deals.select("obj_id0", "deal_name")


def best_credit_profiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Select the credit profile for each active group and resource from the group's packages.

    Limit rows are ranked by null floor first, then highest floor, then lowest profile id.
    """
    return best_profiles(Warehouse(spark, data_dir, store_dir))


def unmatched_package_limits(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List package limits with no matching profile and the number of accounts holding the package.

    If `looks_covered` is true, inserting the missing profiles would not add one for that limit.
    """
    tables = Warehouse(spark, data_dir, store_dir)
    profiles = tables["credit_profiles"]
    unmatched = (
        join_covering(
            join_matching(package_limits(tables), profiles, "anti"), profiles, "left"
        )
        .groupBy("package_id", "resource_id", *SETTINGS)
        .agg((count("credit_profile") > 0).alias("looks_covered"))
    )
    package_deals = catalog(tables, "package").join(
        catalog(tables, "deal"), expr("deal_name = package_name")
    )
    account_counts = (
        active_purchases(tables)
        .join(
            broadcast_if_small(package_deals.select("deal_id", "package_id")), "deal_id"
        )
        .groupBy("package_id")
        .agg(count_distinct("account_obj_id0").alias("n_accounts"))
    )
    return unmatched.join(account_counts, "package_id", "left").fillna(
        0, ["n_accounts"]
    )
