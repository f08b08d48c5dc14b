"""A persistent ledger of loaded files, which makes resubmitting a file idempotent.

Files are identified by content fingerprint rather than by name, and are recorded in the same release
as their rows. An edited file counts as new, so its lines are checked by key. Merging the retired
resource changes keys, so the original keys of the merged rows are recorded too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count_if, lit, when, xxhash64

from carryover.model import TargetTable
from carryover.operators.admission import folded_keys_table_name
from carryover.operators.records import is_real_line
from carryover.operators.skew import broadcast_if_small
from carryover.plans.audit import FILE_COLUMNS
from carryover.rules import MigrationRules
from carryover.runtime.scratch import materialize
from carryover.sources.warehouse import Release, Warehouse

LOADED_FILES = "loaded_files"

_FILE_IDENTITY_COLUMNS = ["feed", "kind", "shard", "records", "fingerprint"]


class AlreadyLoadedError(RuntimeError):
    """Raised when an already loaded file is resubmitted to a job that can't skip it."""


@dataclass(frozen=True)
class Delivery:
    """Submitted input, split into the lines of new files and a list of resubmitted files."""

    new_lines: DataFrame
    resubmitted_files: DataFrame | None = None

    @classmethod
    def check(cls, warehouse: Warehouse, lines: DataFrame) -> Delivery:
        """Check the submitted files against the ledger and separate out those already loaded."""
        if LOADED_FILES not in warehouse:
            return cls(lines)
        resubmitted_files = materialize(
            _fingerprint_files(lines).join(
                warehouse[LOADED_FILES], _FILE_IDENTITY_COLUMNS, "semi"
            )
        )
        if resubmitted_files.isEmpty():
            return cls(lines)
        resubmitted_paths = broadcast_if_small(resubmitted_files.select("file_path"))
        return cls(
            lines.join(resubmitted_paths, "file_path", "anti"), resubmitted_files
        )

    def is_replay(self) -> bool:
        """Whether files were submitted and all of them have already been loaded."""
        return self.resubmitted_files is not None and self.new_lines.isEmpty()

    def require_new(self) -> None:
        """Raise `AlreadyLoadedError` if any file has already been loaded."""
        if self.resubmitted_files is not None:
            path = self.resubmitted_files.first().file_path
            raise AlreadyLoadedError(f"the content of {path} has been loaded before")


def record_loaded_files(
    release: Release, lines: DataFrame, *, by_shard: bool = False
) -> None:
    """Record the source files of `lines` as loaded; `by_shard` allows removing entries per shard."""
    entries = _fingerprint_files(lines).withColumn("release", lit(release.number))
    release.append(LOADED_FILES, entries, by_shard=by_shard)


def record_merged_keys(
    release: Release, df: DataFrame, target: TargetTable, rules: MigrationRules
) -> None:
    """Record the keys of retired-resource rows before they are merged, so they stay reserved."""
    keys = df.filter(col(target.resource) == rules.retired_resource).select(*target.key)
    release.append(folded_keys_table_name(target), keys.dropna().hint("rebalance"))


def with_line_hash(lines: DataFrame) -> DataFrame:
    """Add the `line_hash` used for file fingerprints, so that `line_text` can be dropped."""
    line_hash = when(is_real_line(), xxhash64("line_no", "line_text")).otherwise(0)
    return lines.withColumn("line_hash", line_hash)


def _fingerprint_files(lines: DataFrame) -> DataFrame:
    hashed_lines = lines if "line_hash" in lines.columns else with_line_hash(lines)
    return hashed_lines.groupBy(*FILE_COLUMNS).agg(
        count_if(is_real_line()).alias("records"),
        bit_xor("line_hash").alias("fingerprint"),
    )
