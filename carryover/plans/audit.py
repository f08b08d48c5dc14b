"""The audit trail of a load: the quarantine of rejected lines and the cumulative load log."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    expr,
    lit,
)

from carryover.model import BALANCE, FEEDS, TARGETS, Feed
from carryover.operators.frames import filter_by_feed, union_all
from carryover.operators.records import is_accepted, is_blank, is_real_line, is_rejected
from carryover.rules import MigrationRules
from carryover.sources.warehouse import Release, Warehouse

LOAD_LOG = "load_log"
OVER_BUDGET = "REJECT_BUDGET_EXCEEDED"

FILE_COLUMNS = ("file_path", "feed", "kind", "shard")
REJECT_COLUMNS = (
    "file_path",
    "line_no",
    "feed",
    "kind",
    "shard",
    "line_text",
    "reason",
)
REPORT_SCHEMA = (
    "file_path string, feed string, kind string, shard int, "
    "records bigint, loaded bigint, failed bigint, skipped bigint, over_budget boolean"
)
COUNT_COLUMNS = ("records", "loaded", "failed", "skipped")
REPORT_COLUMNS = (*FILE_COLUMNS, *COUNT_COLUMNS, "over_budget")


class RejectBudgetError(RuntimeError):
    """Raised when a file exceeds its feed's reject budget."""


def quarantine_table(feed: Feed) -> str:
    """Return the name of a feed's quarantine table, which is also its directory in the store."""
    return f"quarantine/{feed.name}"


def quarantine(release: Release, feed: Feed, validated_df: DataFrame) -> None:
    """Append a feed's rejected lines to its quarantine table, rebalancing to avoid small files."""
    rejects = (
        validated_df.filter(is_rejected()).select(*REJECT_COLUMNS).hint("rebalance")
    )
    release.append(
        quarantine_table(feed), rejects.withColumn("release", lit(release.number))
    )


def quarantine_new_rejects(
    release: Release, feed: Feed, validated_df: DataFrame
) -> None:
    """Quarantine rejected lines, skipping those already quarantined by an earlier run."""
    rejects = validated_df.filter(is_rejected())
    if quarantine_table(feed) in release:
        rejects = rejects.join(
            release[quarantine_table(feed)], list(REJECT_COLUMNS), "anti"
        )
    quarantine(release, feed, rejects)


def get_latest_rejects(warehouse: Warehouse) -> DataFrame:
    """Return the lines from both feeds that the latest release rejected."""
    rejects = (warehouse.read_added(quarantine_table(feed)) for feed in FEEDS)
    return union_all(rejects).select(*REJECT_COLUMNS)


class Audit:
    """Tracks a run's validated lines and writes its quarantine and load log entries."""

    def __init__(self, rules: MigrationRules):
        self._rules = rules
        self._started = time.monotonic()
        self._vetted: list[DataFrame] = []
        self._feeds: set[Feed] = set()

    def record(self, validated_df: DataFrame, *feeds: Feed) -> None:
        """Record validated lines from the given feeds, along with their `reason`."""
        self._vetted.append(validated_df.selectExpr(*REJECT_COLUMNS))
        self._feeds.update(feeds)

    def forget(self) -> None:
        """Clear the recorded lines so that they can be recorded again with updated reasons."""
        self._vetted.clear()

    def report(self) -> DataFrame:
        """Return total, loaded, failed and skipped record counts per file, plus `over_budget`.

        The reject budget applies only to loading; staging allows any number of malformed lines.
        """
        return (
            union_all(self._vetted)
            .groupBy(*FILE_COLUMNS)
            .agg(
                count_if(is_real_line()).alias("records"),
                count_if(is_accepted()).alias("loaded"),
                count_if(is_rejected()).alias("failed"),
                count_if(is_blank() & is_real_line()).alias("skipped"),
            )
            .withColumn("over_budget", self._is_over_budget())
        )

    def enforce_budget(self) -> None:
        """Raise `RejectBudgetError` if any file recorded so far exceeds its reject budget."""
        rejects = union_all(self._vetted).filter(is_rejected())
        reject_counts = rejects.groupBy(*FILE_COLUMNS).agg(count("*").alias("failed"))
        worst_file = (
            reject_counts.filter(self._is_over_budget()).orderBy(desc("failed")).first()
        )
        if worst_file:
            raise RejectBudgetError(
                f"{worst_file.file_path} has {worst_file.failed} rejected lines"
            )

    def quarantine(self, release: Release) -> None:
        """Append the rejected lines to each feed's quarantine table."""
        for feed in self._feeds:
            quarantine(release, feed, filter_by_feed(union_all(self._vetted), feed))

    def write(
        self, release: Release, status: str, abort_code: str | None = None
    ) -> None:
        """Quarantine the rejects and log the report."""
        self.quarantine(release)
        if self._vetted:
            self.log(release, self.report(), status, abort_code)

    def log(
        self,
        release: Release,
        report: DataFrame,
        status: str,
        abort_code: Column | str | None = None,
    ) -> None:
        """Append a report to the load log, with the run's elapsed time."""
        entries = report.select(
            *REPORT_COLUMNS,
            lit(status).alias("status"),
            lit(abort_code).cast("string").alias("abort_code"),
            lit(time.monotonic() - self._started).alias("elapsed_seconds"),
            current_timestamp().alias("logged_at"),
            lit(release.job).alias("job"),
            lit(release.number).alias("release"),
        )
        release.append(LOAD_LOG, entries)

    def _is_over_budget(self) -> Column:
        budgets = f"{self._rules.balance_reject_budget}, {self._rules.accumulator_reject_budget}"
        is_load = col("kind").isin(*(target.kind for target in TARGETS))
        return is_load & expr(f"failed > if(feed = '{BALANCE.name}', {budgets})")


@contextmanager
def audited_release(
    warehouse: Warehouse, job: str, rules: MigrationRules, status: str = "loaded"
) -> Iterator[tuple[Release, Audit]]:
    """Open a release that publishes its quarantine and log entries atomically with its tables.

    If the run fails, its table changes are discarded and the cause is logged. A run that exceeds
    its reject budget still writes its counts and rejects, as they are needed to investigate it.
    """
    audit = Audit(rules)
    try:
        with warehouse.release(job) as release:
            yield release, audit
            audit.write(release, status)
    except RejectBudgetError:
        with warehouse.release(job) as release:
            audit.write(release, "aborted", OVER_BUDGET)
        raise
    except Exception as error:
        placeholder_report = warehouse.spark.createDataFrame(
            [[None] * len(REPORT_COLUMNS)], REPORT_SCHEMA
        )
        with warehouse.release(job) as release:
            audit.log(release, placeholder_report, "aborted", _get_error_code(error))
        raise


def _get_error_code(error: Exception) -> str:
    condition = error.getCondition() if isinstance(error, PySparkException) else None
    return condition or type(error).__name__
