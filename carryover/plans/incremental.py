"""Incremental loads that resolve key conflicts instead of rejecting the conflicting lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from carryover.model import (
    ACCUMULATOR,
    ARRIVAL_ORDER_COLUMNS,
    BALANCE,
    SUB_BALANCES,
    Feed,
)
from carryover.operators.admission import without_taken_keys
from carryover.operators.bloom import prefilter_by_keys
from carryover.operators.corrections import update
from carryover.operators.frames import (
    append_rows,
    max_per_key,
    min_per_key,
    filter_by_targets,
)
from carryover.operators.records import get_valid_chunk_records, parse_chunks
from carryover.operators.running import with_row_number
from carryover.operators.skew import find_hot_keys, skew_join
from carryover.plans.audit import quarantine
from carryover.plans.ledger import Delivery, record_loaded_files
from carryover.plans.load import open_chunks
from carryover.runtime.scratch import materialize
from carryover.sources.warehouse import Release, Warehouse

_KEY_COLUMNS = SUB_BALANCES.key
_VALUE_COLUMNS = ("current_bal", "valid_from", "valid_to")
_HEADER_KEY = ("obj_id0", "rec_id2")


def upsert_sub_balances(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed: Feed = BALANCE,
) -> DataFrame:
    """Upsert a delivery of corrections into `sub_balances`, using the latest line for each key.

    Updated rows keep their subtype, and malformed lines are quarantined. Returns the whole table
    with each row's `outcome`: `inserted`, `updated` or `unchanged`.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    target_df = warehouse.read_whole(SUB_BALANCES.table)
    with warehouse.release("upsert_sub_balances") as release:
        records = _quarantine_and_get_valid_records(
            release, feed, open_chunks(warehouse, feed)
        )
        latest_df = materialize(
            max_per_key(
                records, _KEY_COLUMNS, [*ARRIVAL_ORDER_COLUMNS, *_VALUE_COLUMNS]
            ).drop(*ARRIVAL_ORDER_COLUMNS)
        )

        updates_df = latest_df.select(
            *_KEY_COLUMNS, struct(*_VALUE_COLUMNS).alias("offered")
        )
        existing_df = update(
            skew_join(target_df, updates_df, _KEY_COLUMNS, "left").withColumn(
                "outcome", lit("unchanged")
            ),
            col("offered") != struct(*_VALUE_COLUMNS),
            outcome="updated",
            **{name: col("offered")[name] for name in _VALUE_COLUMNS},
        )
        inserts_df = without_taken_keys(latest_df, target_df, SUB_BALANCES).selectExpr(
            *SUB_BALANCES.fields, "0L AS subtype", "'inserted' AS outcome"
        )
        release.replace(
            SUB_BALANCES.table, append_rows(existing_df.drop("offered"), inserts_df)
        )
    return warehouse.read(SUB_BALANCES.table, "outcome string")


def append_with_continued_numbers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed: Feed = ACCUMULATOR,
) -> DataFrame:
    """Append a delivery to `sub_balances`, continuing the `rec_id` sequence per group and resource.

    Exact duplicates are dropped, previously loaded files are skipped, and malformed lines are
    quarantined. Returns the new rows, with each row's original `rec_id` as `file_rec_id`.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    submitted_lines = filter_by_targets(open_chunks(warehouse, feed), [SUB_BALANCES])
    new_lines = Delivery.check(warehouse, submitted_lines).new_lines
    with warehouse.release("append_with_continued_numbers") as release:
        record_loaded_files(release, new_lines)
        records = _quarantine_and_get_valid_records(release, feed, new_lines)
        deduped_df = materialize(
            min_per_key(records, SUB_BALANCES.fields, ARRIVAL_ORDER_COLUMNS)
        )
        n_rows = deduped_df.count()
        hot_keys = find_hot_keys(deduped_df, _HEADER_KEY, n_rows)
        existing_df = prefilter_by_keys(
            warehouse[SUB_BALANCES.table], deduped_df, _HEADER_KEY, n_rows
        )
        max_rec_ids = existing_df.groupBy(*_HEADER_KEY).agg(
            F.max("rec_id").alias("highest")
        )
        joined_df = skew_join(deduped_df, max_rec_ids, _HEADER_KEY, "left", hot_keys)
        renumbered_df = with_row_number(
            joined_df,
            "position",
            per=_HEADER_KEY,
            order=ARRIVAL_ORDER_COLUMNS,
            hot=hot_keys,
        ).withColumns(
            {
                "file_rec_id": col("rec_id"),
                "rec_id": expr("coalesce(highest, 0) + position"),
                "subtype": expr("0L"),
            }
        )
        release.append(
            SUB_BALANCES.table,
            renumbered_df.select(*SUB_BALANCES.columns, "file_rec_id"),
        )
    return warehouse.read_added(SUB_BALANCES.table, "file_rec_id bigint").drop(
        "subtype"
    )


def _quarantine_and_get_valid_records(
    release: Release, feed: Feed, lines: DataFrame
) -> DataFrame:
    """Quarantine the feed's malformed sub-balance lines and return the well-formed ones."""
    quarantine(release, feed, parse_chunks(lines, SUB_BALANCES))
    return get_valid_chunk_records(lines, SUB_BALANCES)
