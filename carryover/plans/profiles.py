"""Jobs that maintain the credit profiles and assign them to headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.model import HEADERS
from carryover.operators.credit import (
    assign_profiles,
    with_missing_profiles,
    with_survivors,
)
from carryover.operators.skew import broadcast_if_small
from carryover.rules import DEFAULT_RULES, MigrationRules
from carryover.sources.warehouse import Warehouse

_REMAPPED_COLUMNS = (*HEADERS.key, "old_profile", "credit_profile")


def insert_missing_profiles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Insert profiles with new ids for package settings that have no matching profile.

    Returns all profiles with an `is_new` flag. Settings without a limit or thresholds never match,
    so they are inserted on every run; `consolidate_credit_profiles` removes the duplicates.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    with warehouse.release("insert_missing_profiles") as release:
        release.replace("credit_profiles", with_missing_profiles(release, rules))
    return warehouse.read("credit_profiles", "is_new boolean")


def repair_credit_profiles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Assign existing headers their package's profile and apply the default and forced profiles.

    Returns every header with its `old_profile` and `changed_by`, the last rule that changed it.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    with warehouse.release("repair_credit_profiles") as release:
        release.replace(HEADERS.table, assign_profiles(release, rules))
    updated_headers = warehouse.read(
        HEADERS.table, "old_profile bigint, changed_by string"
    )
    return updated_headers.select(*_REMAPPED_COLUMNS, "changed_by")


def consolidate_credit_profiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate credit profiles, keeping the lowest id, and remap the headers to that id.

    Returns every header with its `old_profile`.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    profiles = with_survivors(warehouse.read_whole("credit_profiles"))
    with warehouse.release("consolidate_credit_profiles") as release:
        release.replace(
            "credit_profiles", profiles.filter("rec_id = survivor").drop("survivor")
        )
        id_mapping = broadcast_if_small(
            profiles.selectExpr("rec_id AS old_profile", "survivor")
        )
        remapped_headers = (
            release[HEADERS.table]
            .withColumnRenamed("credit_profile", "old_profile")
            .join(id_mapping, "old_profile", "left")
            .selectExpr("*", "coalesce(survivor, old_profile) AS credit_profile")
        )
        release.replace(HEADERS.table, remapped_headers)
    return warehouse.read(HEADERS.table, "old_profile bigint").select(
        *_REMAPPED_COLUMNS
    )
