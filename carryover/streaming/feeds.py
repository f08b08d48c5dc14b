"""Streaming jobs for the nightly balance and accumulator (usage counter) feeds.

Each job reads Parquet files as they arrive in `inbox_dir`, or replays the stored feed if it is not
set. Records can arrive months late and must never be dropped, so no stream uses a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, to_date

from carryover.functions.amounts import effective_amount, total
from carryover.functions.times import SECONDS_PER_DAY, epoch_seconds, epoch_to_utc
from carryover.model import ACCUMULATOR, BALANCE, HEADERS, SUB_BALANCES
from carryover.operators.admission import without_taken_keys
from carryover.operators.conversion import convert, headers_needed
from carryover.operators.cycles import get_dated_cycles
from carryover.operators.extracts import scale_amounts
from carryover.operators.frames import with_columns_computed_once
from carryover.operators.lookups import get_routes_for_records
from carryover.rules import DEFAULT_RULES, MigrationRules
from carryover.runtime.scratch import materialize
from carryover.sources.warehouse import Release, Warehouse
from carryover.streaming.runner import StreamSpec, run_stream
from carryover.streaming.tables import KeyedTable

STREAMED_SUB_BALANCES = "streamed/sub_balances"
STREAMED_HEADERS = "streamed/headers"
LAST_SEQUENCE_NUMBERS = KeyedTable("streamed/last_numbers", ("accountkey", "rec_id2"))
LATEST_ACCUMULATORS = KeyedTable(
    "streamed/latest_accumulators", ("subskey", "cumulateid")
)
DAILY_TOTALS = KeyedTable("streamed/daily_totals", ("shard", "apply_day"))


def stream_prepare_balances(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    inbox_dir: str | None = None,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Convert incoming balances to sub-balances, continuing sequence numbers from earlier batches.

    The last sequence number per account and resource is published atomically with the rows that
    used it. Returns all sub-balances created so far.
    """

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        sub_balances_df = convert(
            scale_amounts(batch_df, rules.scaled_types),
            release,
            BALANCE,
            within=(),
            keep=["acctbalanceid"],
            last_numbers=LAST_SEQUENCE_NUMBERS.read_for(
                release, batch_df, [BALANCE.owner_key]
            ),
            routes=get_routes_for_records(batch_df, release, BALANCE),
        )
        release.append(STREAMED_SUB_BALANCES, sub_balances_df)
        added_by_key = release.read_added(STREAMED_SUB_BALANCES).groupBy(
            *LAST_SEQUENCE_NUMBERS.key
        )
        LAST_SEQUENCE_NUMBERS.upsert(
            release, added_by_key.agg(F.max("rec_id").alias("last_rec_id"))
        )

    stream = StreamSpec("prepare_balances", BALANCE.table, write_batch)
    warehouse = run_stream(Warehouse(spark, data_dir, store_dir), stream, inbox_dir)
    return warehouse[STREAMED_SUB_BALANCES].select(
        "acctbalanceid", "accountkey", *SUB_BALANCES.fields
    )


def stream_new_headers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Create the headers that incoming accumulators need and billing lacks, once per key.

    Returns all headers created so far.
    """

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        existing_df = release[HEADERS.table].select(*HEADERS.columns)
        if STREAMED_HEADERS in release:
            existing_df = existing_df.unionByName(release[STREAMED_HEADERS])
        routes = get_routes_for_records(batch_df, release, ACCUMULATOR)
        required_df = headers_needed(
            batch_df, release, ACCUMULATOR, within=(), routes=routes
        )
        missing_df = without_taken_keys(
            materialize(required_df.dropna()), existing_df, HEADERS
        )
        release.append(
            STREAMED_HEADERS, missing_df.selectExpr("*", "0L AS credit_profile")
        )

    stream = StreamSpec("new_headers", ACCUMULATOR.table, write_batch)
    return run_stream(Warehouse(spark, data_dir, store_dir), stream, inbox_dir)[
        STREAMED_HEADERS
    ]


def stream_latest_accumulators(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest record of the most recent cycle for each subscriber and accumulator.

    A late-arriving record for an older cycle is counted but does not replace the current value.
    """

    def aggregate(accumulators_df: DataFrame) -> DataFrame:
        latest_record = F.max(struct("valid_from", "staged_at", "amount"))
        return (
            get_dated_cycles(accumulators_df)
            .groupBy(*LATEST_ACCUMULATORS.key)
            .agg(latest_record.alias("newest"), count("*").alias("n_records"))
            .select(*LATEST_ACCUMULATORS.key, "newest.*", "n_records")
        )

    stream = StreamSpec(
        "latest_accumulators", ACCUMULATOR.table, LATEST_ACCUMULATORS.upsert, aggregate
    )
    warehouse = run_stream(Warehouse(spark, data_dir, store_dir), stream, inbox_dir)
    return LATEST_ACCUMULATORS.read(warehouse)


def stream_daily_feed_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    inbox_dir: str | None = None,
    late_after_days: int = 7,
) -> DataFrame:
    """Aggregate incoming balances by shard and effective date, with a count of those staged late."""

    def aggregate(balances_df: DataFrame) -> DataFrame:
        apply_epoch = col("applied")
        is_late = col("staged_at") > epoch_to_utc(
            apply_epoch + late_after_days * SECONDS_PER_DAY
        )
        return (
            with_columns_computed_once(
                balances_df, {"applied": epoch_seconds("applytime")}
            )
            .filter(apply_epoch.isNotNull())
            .groupBy("shard", to_date(epoch_to_utc(apply_epoch)).alias("apply_day"))
            .agg(
                count("*").alias("n_records"),
                count_if(is_late).alias("n_late"),
                total(effective_amount(BALANCE), 4).alias("total_amount"),
            )
        )

    stream = StreamSpec(
        "daily_feed_totals",
        BALANCE.table,
        DAILY_TOTALS.upsert,
        aggregate,
        state_partitions=4,
    )
    return DAILY_TOTALS.read(
        run_stream(Warehouse(spark, data_dir, store_dir), stream, inbox_dir)
    )
