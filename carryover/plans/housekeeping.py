"""Store maintenance jobs. They read only manifests and directory names, not table data."""

from __future__ import annotations

from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from carryover.sources.manifest import Manifest, Part
from carryover.sources.warehouse import Warehouse


def release_history(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """List the store's releases, each with the job that published it and the tables it changed."""
    manifests = _load_manifests(Warehouse(spark, data_dir, store_dir))
    rows = [
        (after.number, after.job, sorted(_changed_tables(before, after)))
        for before, after in pairwise(manifests)
    ]
    return spark.createDataFrame(rows, "release int, job string, tables array<string>")


def restore_release(
    spark: SparkSession, data_dir: str, store_dir: str, *, release: int
) -> DataFrame:
    """Roll all tables back to an earlier release by republishing it; 0 is the initial state.

    The load log and the ledger of loaded files are rolled back too, so reverted loads can be rerun.
    Streaming progress can't be rolled back, so this raises if it would revert a micro-batch.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    current_manifest = warehouse.manifest
    if not 0 <= release <= current_manifest.number:
        raise ValueError(
            f"the store has the releases 0 to {current_manifest.number}, not {release}"
        )
    target_manifest = Manifest.load(warehouse.files, warehouse.store_dir, release)
    if _stream_progress(target_manifest) != _stream_progress(current_manifest):
        raise ValueError(f"a stream has published since release {release}")
    restored_manifest = replace(
        target_manifest,
        number=current_manifest.number + 1,
        job=f"restore release {release}",
    )
    restored_manifest.publish(warehouse.files, warehouse.store_dir)
    return release_history(spark, data_dir, store_dir)


def list_folders(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """List the directories published by all releases, with an `is_current` flag.

    Downstream systems should read the current ones. The others are needed only to restore an
    earlier release, and deleting them is left to the operator.
    """
    manifests = _load_manifests(Warehouse(spark, data_dir, store_dir))
    current_parts = _published_parts(manifests[-1])
    rows = [
        (table, part.shard, part.release, part.path, (table, part) in current_parts)
        for table, part in set().union(*map(_published_parts, manifests))
    ]
    schema = (
        "table_name string, shard int, release int, path string, is_current boolean"
    )
    return spark.createDataFrame(sorted(rows, key=lambda row: row[3]), schema)


def _load_manifests(warehouse: Warehouse) -> list[Manifest]:
    release_numbers = range(warehouse.manifest.number + 1)
    return [
        Manifest.load(warehouse.files, warehouse.store_dir, number)
        for number in release_numbers
    ]


def _changed_tables(before: Manifest, after: Manifest) -> set[str]:
    table_names = before.tables.keys() | after.tables.keys()
    return {
        name
        for name in table_names
        if before.tables.get(name) != after.tables.get(name)
    }


def _stream_progress(manifest: Manifest) -> dict[str, int]:
    return {
        name: batch_id
        for name, batch_id in manifest.marks.items()
        if name.startswith("streams/")
    }


def _published_parts(manifest: Manifest) -> set[tuple[str, Part]]:
    """Return (table name, part) pairs, excluding the original input data that appends extend."""
    tables = manifest.tables.items()
    return {
        (name, part)
        for name, table in tables
        for part in table.parts
        if part.release > 0
    }
