"""Jobs that populate and maintain the staging tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, unix_timestamp

from carryover.functions.amounts import has_type_in, total
from carryover.functions.times import epoch_to_utc
from carryover.model import ACCUMULATOR, BALANCE, FEEDS, Feed
from carryover.operators.extracts import Extracts, scale_amounts, to_staged_records
from carryover.operators.frames import union_feeds, filter_by_shards
from carryover.operators.lookups import merge_resource_ids
from carryover.operators.records import is_accepted, clear_accepted_line_text
from carryover.plans.audit import quarantine_new_rejects
from carryover.plans.intake import open_extracts
from carryover.plans.ledger import with_line_hash
from carryover.rules import DEFAULT_RULES, WIDE_SCALED_TYPES, MigrationRules
from carryover.runtime.scratch import materialize, scratch_scope
from carryover.sources.warehouse import Release, Warehouse


def staging_table(feed: Feed) -> str:
    """Return the name of the table of scaled, cleaned records from a feed's current extracts."""
    return f"staging/{feed.name}"


def stage_extracts(
    release: Release, extracts: Extracts, feed: Feed, rules: MigrationRules
) -> DataFrame:
    """Overwrite the staged rows of the delivered shards and return all lines with their `reason`.

    Lines are parsed once and materialized for reuse by the staging table, quarantine, log and ledger.
    """
    parsed = materialize(
        clear_accepted_line_text(with_line_hash(extracts.parse(feed, rules)))
    )
    staged = to_staged_records(parsed.filter(is_accepted()), feed, rules)
    release.replace_shards(staging_table(feed), staged, extracts.scope)
    return parsed


def stage_balance_extract(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    shards: Sequence[int] | None = None,
    landing_dir: str | None = None,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Read the balance extracts into a typed, scaled and cleaned staging table, and return it."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    staged = _stage_feed(warehouse, BALANCE, shards, landing_dir, rules)
    return staged.select("shard", *BALANCE.layout.fields, "brm_res_id")


def stage_accumulator_extract(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    shards: Sequence[int] | None = None,
    landing_dir: str | None = None,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Read the usage-counter extracts into a typed and cleaned staging table, and return it."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    staged = _stage_feed(warehouse, ACCUMULATOR, shards, landing_dir, rules)
    return staged.select("shard", *ACCUMULATOR.layout.fields)


def refresh_staging_shard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    shard: int = 1,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite one shard of `balance_feed` with its current extract, leaving the others unchanged.

    The first refresh partitions the table by shard. Later refreshes write only their own partition,
    which is left empty if the extract has no records. Returns the stored table's row counts and
    totals per shard and balance type.
    """
    rules.check_shards([shard])
    warehouse = Warehouse(spark, data_dir, store_dir)
    balances = warehouse[BALANCE.table]
    if not warehouse.describe(BALANCE.table).is_by_shard:
        with warehouse.release("store balance_feed by shard") as release:
            release.replace_shards(BALANCE.table, release[BALANCE.table], shards=None)
    with warehouse.release(f"refresh shard {shard} of balance_feed") as release:
        records = filter_by_shards(open_extracts(warehouse).records(BALANCE), [shard])
        refreshed = records.withColumn(
            "staged_at", epoch_to_utc(unix_timestamp())
        ).select(*balances.columns)
        release.replace_shards(BALANCE.table, refreshed, [shard])
    return (
        warehouse[BALANCE.table]
        .groupBy("shard", "acctbalancetype")
        .agg(
            count("*").alias("n_rows"),
            total("amount0", 4).alias("total_amount0"),
            total("amount1", 4).alias("total_amount1"),
        )
    )


def enrich_resource_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the crosswalks' resource ids into both staged feeds, keeping unmapped rows.

    Returns each row's owner, code, resource id and `outcome`.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    with warehouse.release("enrich_resource_ids") as release:
        for feed in FEEDS:
            release.replace(
                feed.table, merge_resource_ids(release[feed.table], warehouse, feed)
            )
    return union_feeds(
        lambda feed: warehouse.read(feed.table, "outcome string").selectExpr(
            "shard",
            f"{feed.owner_key} AS owner_key",
            f"{feed.code} AS legacy_id",
            "brm_res_id",
            "outcome",
        )
    )


def scale_amounts_wide(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Preview the staged balances with scaling applied to the wider list of balance types.

    To migrate with that list, set the `scaled_types` rule to `WIDE_SCALED_TYPES`.
    """
    balances = Warehouse(spark, data_dir, store_dir)[BALANCE.table]
    return scale_amounts(balances, WIDE_SCALED_TYPES).select(
        "acctbalanceid",
        "accountkey",
        "acctbalancetype",
        "amount0",
        "amount1",
        has_type_in(WIDE_SCALED_TYPES).alias("scaled"),
    )


def _stage_feed(
    warehouse: Warehouse,
    feed: Feed,
    shards: Sequence[int] | None,
    landing_dir: str | None,
    rules: MigrationRules,
) -> DataFrame:
    extracts = open_extracts(warehouse, [feed], shards, landing_dir, rules)
    job_name = f"stage {feed.name} extracts"
    with scratch_scope(warehouse.spark), warehouse.release(job_name) as release:
        quarantine_new_rejects(
            release, feed, stage_extracts(release, extracts, feed, rules)
        )
    return warehouse[staging_table(feed)]
