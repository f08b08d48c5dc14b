"""Jobs that convert legacy records into header and sub-balance load files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, concat, count, lit, substring_index

from carryover.functions.amounts import total
from carryover.model import ACCUMULATOR, BALANCE, FEEDS, HEADERS, SUB_BALANCES, Feed
from carryover.operators.conversion import (
    convert,
    convert_by_merged_resource,
    headers_needed,
    headers_of,
)
from carryover.operators.extracts import scale_amounts
from carryover.operators.frames import union_feeds, filter_by_shards
from carryover.operators.records import is_accepted, parse_lines
from carryover.plans.audit import quarantine_new_rejects
from carryover.plans.intake import open_extracts
from carryover.plans.staging import stage_extracts, staging_table
from carryover.rules import DEFAULT_RULES, MigrationRules
from carryover.runtime.scratch import materialize, scratch_scope
from carryover.runtime.threads import run_concurrently
from carryover.sources.chunks import (
    export_chunks,
    find_chunks,
    publish_chunks,
    prepared_chunks_dir,
)
from carryover.sources.landing import read_unnumbered_lines
from carryover.sources.warehouse import Warehouse

SUB_BALANCE_EXPORT = "export/sub_balances"
ENRICHED_BALANCE = "enriched_balance"

# Published files may have empty key fields, because the tables allow null keys.
_UNKEYED_LAYOUT = replace(SUB_BALANCES.layout, key=())


def prepared_table(feed: Feed) -> str:
    """Return the name of the table of a feed's prepared sub-balances, typed and with owners."""
    return f"prepared/{feed.name}"


def prepare_balances(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    shards: Sequence[int] | None = None,
    landing_dir: str | None = None,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Convert the balance extracts into load files and return the prepared sub-balances.

    Each shard's valid extract takes precedence over its raw extract. Malformed lines are
    quarantined. Staged rows and chunks are overwritten for the selected shards only. Chunks are
    written to `out/balance` in the store.
    """
    return _prepare_feed(
        Warehouse(spark, data_dir, store_dir), BALANCE, shards, landing_dir, rules
    )


def prepare_accumulators(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    shards: Sequence[int] | None = None,
    landing_dir: str | None = None,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Convert the usage-counter extracts into load files. See `prepare_balances` for details."""
    return _prepare_feed(
        Warehouse(spark, data_dir, store_dir), ACCUMULATOR, shards, landing_dir, rules
    )


def prepare_headers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Write only the header chunks of both feeds and return their rows.

    Headers need no amounts or row numbering, so this is much cheaper than preparing a feed again.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    extracts = open_extracts(warehouse)

    def publish_headers(feed: Feed) -> DataFrame:
        headers = materialize(
            headers_needed(extracts.records(feed, rules), warehouse, feed)
        )
        output_dir = prepared_chunks_dir(warehouse.store_dir, feed.name)
        publish_chunks({HEADERS: headers}, feed, output_dir, None, rules)
        return headers

    return union_feeds(run_concurrently(spark, publish_headers, FEEDS).get)


def hand_off_load_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    balance_dir: str | None = None,
    accumulator_dir: str | None = None,
    shards: Sequence[int] | None = None,
    landing_dir: str | None = None,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Prepare both feeds and publish the load files to an external loader's input directories.

    The directories default to `out/<feed>` in the store. A rerun overwrites only its own shards'
    files. Returns the line count and total balance of every chunk in the directories, computed by
    reading the files back.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    output_dirs = {
        feed: output_dir or prepared_chunks_dir(warehouse.store_dir, feed.name)
        for feed, output_dir in ((BALANCE, balance_dir), (ACCUMULATOR, accumulator_dir))
    }
    if len({output_dir.rstrip("/") for output_dir in output_dirs.values()}) < len(
        output_dirs
    ):
        raise ValueError(
            "the feeds' files have the same names, so each needs a folder of its own"
        )
    _prepare_and_publish_feeds(warehouse, output_dirs, shards, landing_dir, rules)

    chunks = [
        chunk
        for feed in FEEDS
        for chunk in find_chunks(spark, output_dirs[feed], feed, None, rules)
    ]
    file_name = substring_index("file_path", "/", -1).alias("file_name")
    return (
        parse_lines(read_unnumbered_lines(spark, chunks), _UNKEYED_LAYOUT)
        .groupBy("feed", file_name, "kind", "shard")
        .agg(count("*").alias("n_lines"), total("current_bal").alias("total_bal"))
    )


def prepare_from_enriched(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Prepare `balance_feed` using its merged resource ids, so unmapped balances are retained.

    Unlike `prepare_balances`, this skips catalog validation and rounding. Chunks are written to a
    separate directory, `out/enriched_balance`, so that load jobs don't pick them up by mistake.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    staged = scale_amounts(warehouse[BALANCE.table], rules.scaled_types)
    with scratch_scope(spark):
        converted = convert_by_merged_resource(staged, warehouse)
        prepared = warehouse.rewrite(
            f"prepared/{ENRICHED_BALANCE}", converted, "prepare_from_enriched"
        )
        _publish_feed_chunks(
            prepared,
            BALANCE,
            prepared_chunks_dir(warehouse.store_dir, ENRICHED_BALANCE),
            None,
            rules,
        )
    return prepared


def export_sub_balance_chunks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Export `sub_balances` as chunks for a bulk loader and return the rows read back from them.

    Overwrites any previous export in the store's `export/sub_balances`. A line that fails to parse
    raises an error. Empty key fields are allowed, because the table may contain null keys.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    export_dir = f"{warehouse.store_dir}/{SUB_BALANCE_EXPORT}"
    paths = export_chunks(
        warehouse[SUB_BALANCES.table], SUB_BALANCES, export_dir, rules
    )
    parsed = parse_lines(
        spark.read.load(paths, "text", "line_text string"), _UNKEYED_LAYOUT
    )
    error_message = concat(lit("an exported line doesn't read back: "), "line_text")
    validated = parsed.filter(assert_true(is_accepted(), error_message).isNull())
    return validated.select(*SUB_BALANCES.fields)


def _prepare_feed(
    warehouse: Warehouse,
    feed: Feed,
    shards: Sequence[int] | None,
    landing_dir: str | None,
    rules: MigrationRules,
) -> DataFrame:
    output_dir = prepared_chunks_dir(warehouse.store_dir, feed.name)
    _prepare_and_publish_feeds(
        warehouse, {feed: output_dir}, shards, landing_dir, rules
    )
    return filter_by_shards(warehouse[prepared_table(feed)], shards)


def _prepare_and_publish_feeds(
    warehouse: Warehouse,
    output_dirs: Mapping[Feed, str],
    shards: Sequence[int] | None,
    landing_dir: str | None,
    rules: MigrationRules,
) -> None:
    """Stage and convert the feeds in one release, then publish the committed rows as chunks."""
    spark, feeds = warehouse.spark, list(output_dirs)
    with scratch_scope(spark):
        extracts = open_extracts(warehouse, feeds, shards, landing_dir, rules)
        with warehouse.release(
            f"prepare {' and '.join(f.name for f in feeds)} chunks"
        ) as release:
            for feed in feeds:
                quarantine_new_rejects(
                    release, feed, stage_extracts(release, extracts, feed, rules)
                )
                staged = filter_by_shards(release[staging_table(feed)], shards)
                release.replace_shards(
                    prepared_table(feed), convert(staged, warehouse, feed), shards
                )

        def publish_feed(feed: Feed) -> None:
            prepared = filter_by_shards(warehouse[prepared_table(feed)], shards)
            _publish_feed_chunks(prepared, feed, output_dirs[feed], shards, rules)

        run_concurrently(spark, publish_feed, feeds)


def _publish_feed_chunks(
    sub_balances: DataFrame,
    feed: Feed,
    output_dir: str,
    shards: Sequence[int] | None,
    rules: MigrationRules,
) -> None:
    publish_chunks(
        {HEADERS: headers_of(sub_balances), SUB_BALANCES: sub_balances},
        feed,
        output_dir,
        shards,
        rules,
    )
