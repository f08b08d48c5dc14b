"""Resumable and revertible loads, and recovery drills that exercise them."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from carryover.functions.amounts import total
from carryover.model import (
    ACCUMULATOR,
    BALANCE,
    HEADERS,
    SUB_BALANCES,
    TARGETS,
    Feed,
    TargetTable,
)
from carryover.operators.admission import (
    select_accepted_rows,
    pending_table_name,
    validate_chunks,
)
from carryover.operators.frames import filter_by_shards, filter_by_targets, union_all
from carryover.operators.records import repair_chunks
from carryover.operators.skew import skew_join
from carryover.plans.audit import audited_release
from carryover.plans.ledger import LOADED_FILES, Delivery, record_loaded_files
from carryover.plans.load import add_and_correct, load_balances, load_feed, open_chunks
from carryover.rules import DEFAULT_RULES, MigrationRules
from carryover.runtime.scratch import new_scratch_dir
from carryover.sources.warehouse import Warehouse

REPAIRED_CHUNKS = "mended/balance"

# Marker recording that a revertible load has run against the store.
_REVERTIBLE_LOAD = "revertible_load"
# Default shard for the rollback drill; other shards are loaded both before and after it.
_DRILL_SHARD = 2


class RollbackError(RuntimeError):
    """There has been no revertible load, or its rows can no longer be told from the others."""


def load_shard_by_shard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed: Feed = ACCUMULATOR,
    stop_after_headers_of: int | None = None,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Load a feed's shards in ascending order, headers first, committing after each shard.

    A shard's accepted rows, rejects, log entries and ledger entries are committed atomically, so
    after any interruption the next run skips the shards already in the ledger. Rows stay in pending
    tables, with their keys reserved, until the last shard is loaded; they are then corrected and
    published to the billing tables in a single release. Returns the sub-balances.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    pending_marker = f"pending/{feed.name}"
    lines = Delivery.check(warehouse, open_chunks(warehouse, feed)).new_lines
    steps = _get_load_steps(lines, stop_after_headers_of)
    # Lower shards win key conflicts, so validating in one pass matches validating shard by shard.
    validated = validate_chunks(warehouse, lines, list({target for _, target in steps}))

    for shard, shard_steps in groupby(steps, key=lambda step: step[0]):
        targets = [target for _, target in shard_steps]
        job_name = f"load {feed.name} chunks of shard {shard}"
        with audited_release(warehouse, job_name, rules) as (release, audit):
            record_loaded_files(
                release, filter_by_targets(filter_by_shards(lines, [shard]), targets)
            )
            for target in targets:
                outcomes = filter_by_shards(validated[target], [shard])
                release.append(
                    pending_table_name(feed, target),
                    select_accepted_rows(outcomes, target),
                )
                audit.record(outcomes, feed)
            release.mark(pending_marker, 1)
            audit.enforce_budget()

    if stop_after_headers_of is None and warehouse.marks.get(pending_marker, 1):
        with warehouse.release(f"finish {feed.name} load") as release:
            pending_rows = {}
            for target in TARGETS:
                table_name, empty_df = pending_table_name(feed, target), warehouse[
                    target.table
                ].limit(0)
                pending_rows[target] = (
                    warehouse[table_name] if table_name in warehouse else empty_df
                )
                release.replace(table_name, empty_df)
            add_and_correct(release, feed, pending_rows, rules)
            release.mark(pending_marker, 0)
    return warehouse[SUB_BALANCES.table]


def resume_accumulator_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recovery drill: stop an accumulator load after its last shard's headers, then resume it.

    The second run relies only on state persisted in the store. Returns the final sub-balances,
    which match those of an uninterrupted load.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    last_shard = open_chunks(warehouse, ACCUMULATOR).agg(F.max("shard")).first()[0]
    load_shard_by_shard(
        spark, data_dir, warehouse.store_dir, stop_after_headers_of=last_shard
    )
    return load_shard_by_shard(spark, data_dir, warehouse.store_dir)


def replay_balance_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Idempotency drill: load the balance chunks, then resubmit the same files.

    The second run only logs the files as `already_loaded`. Returns each final header with the
    count and total of its sub-balances.
    """
    store_dir = store_dir or new_scratch_dir(spark)
    load_balances(spark, data_dir, store_dir)
    sub_balance_totals = (
        load_balances(spark, data_dir, store_dir)
        .groupBy("obj_id0", col("rec_id2").alias("rec_id"))
        .agg(count("*").alias("n_subs"), total("current_bal").alias("total_bal"))
    )
    headers = Warehouse(spark, data_dir, store_dir)[HEADERS.table]
    return skew_join(headers, sub_balance_totals, HEADERS.key, "left").fillna(
        0, ["n_subs", "total_bal"]
    )


def load_mended_rejects(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Load the balance chunks, repair their malformed lines and reload the repaired files in full.

    The repaired files are stored in the `mended/balance` table. The second load adds only the
    repaired rows: it rejects every key the table has held, including keys from before a resource
    merge. Returns the sub-balances with `loaded_in`: 1 or 2 for the load that added them, or 0 for
    pre-existing rows.
    """
    first_warehouse = Warehouse(spark, data_dir, store_dir)
    lines = open_chunks(first_warehouse, BALANCE, rules=rules)
    load_feed(first_warehouse, BALANCE, lines, rules)
    first_release = first_warehouse.manifest.number
    repaired = union_all(repair_chunks(lines, target) for target in TARGETS)
    first_warehouse.rewrite(REPAIRED_CHUNKS, repaired, "mend balance chunks")

    second_warehouse = first_warehouse.reopen()
    load_feed(second_warehouse, BALANCE, second_warehouse[REPAIRED_CHUNKS], rules)
    loaded_in_expr = f"decode(loaded_by, {first_release}, 1, {second_warehouse.manifest.number}, 2, 0) AS loaded_in"
    return second_warehouse.read(SUB_BALANCES.table, "loaded_by int").selectExpr(
        *SUB_BALANCES.columns, loaded_in_expr
    )


def load_revertibly(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed: Feed = BALANCE,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Append a feed's sub-balances without corrections, so that any shard can be rolled back.

    The new rows are partitioned by shard. Returns the sub-balances with `loaded_shard`, which is
    null for pre-existing rows.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    submitted = filter_by_targets(open_chunks(warehouse, feed), [SUB_BALANCES])
    lines = Delivery.check(warehouse, submitted).new_lines
    with audited_release(warehouse, f"load {feed.name} revertibly", rules) as (
        release,
        audit,
    ):
        record_loaded_files(release, lines, by_shard=True)
        validated = validate_chunks(warehouse, lines, [SUB_BALANCES])[SUB_BALANCES]
        accepted = select_accepted_rows(
            validated, SUB_BALANCES, "shard", "shard AS loaded_shard"
        )
        release.append(SUB_BALANCES.table, accepted, by_shard=True)
        release.mark(_REVERTIBLE_LOAD, release.number)
        audit.record(validated, feed)
        audit.enforce_budget()
    return warehouse.read(SUB_BALANCES.table, "loaded_shard int")


def back_out_shard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    shard: int | None = None,
) -> DataFrame:
    """Roll back the rows that revertible loads added for one shard, leaving other shards intact.

    The shard's partitions are dropped from the table and the ledger, so no data is rewritten, the
    rollback is idempotent and the shard can be reloaded. Without `store_dir` this runs as a drill,
    which first loads the balances and by default rolls back shard 2. Returns the same columns as
    `load_revertibly`.
    """
    if store_dir is None:
        store_dir, shard = new_scratch_dir(spark), shard or _DRILL_SHARD
        load_revertibly(spark, data_dir, store_dir)
    elif shard is None:
        raise ValueError("name the shard to back out")

    warehouse = Warehouse(spark, data_dir, store_dir)
    if _REVERTIBLE_LOAD not in warehouse.marks:
        raise RollbackError("the store has had no revertible load")
    with warehouse.release(f"back out shard {shard}") as release:
        rewrite_release = min(
            part.release for part in release.parts(SUB_BALANCES.table)
        )
        load_releases = [
            part.release for part in release.parts(LOADED_FILES) if part.shard == shard
        ]
        if any(load_release < rewrite_release for load_release in load_releases):
            raise RollbackError(
                f"release {rewrite_release} has rewritten shard {shard}'s rows"
            )
        for table in (SUB_BALANCES.table, LOADED_FILES):
            release.drop_shard(table, shard)
    return warehouse.read(SUB_BALANCES.table, "loaded_shard int")


def _get_load_steps(
    lines: DataFrame, stop_after_headers_of: int | None
) -> list[tuple[int, TargetTable]]:
    """Return the (shard, target) pairs that have lines, in load order, up to the stop point."""
    shard_kinds = set(map(tuple, lines.select("shard", "kind").distinct().collect()))
    shards = sorted({shard for shard, _ in shard_kinds})
    steps = [
        (s, target)
        for s in shards
        for target in TARGETS
        if (s, target.kind) in shard_kinds
    ]
    if (stop_shard := stop_after_headers_of) is None:
        return steps
    return [
        (s, target)
        for s, target in steps
        if s < stop_shard or (s, target) == (stop_shard, HEADERS)
    ]
