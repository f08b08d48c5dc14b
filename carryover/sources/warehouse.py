"""Access to the input tables, overlaid with the versions that jobs have published to a store.

Parquet has no transactions, and a job usually changes several tables that it also reads. Jobs
therefore never overwrite or delete data: they write new directories, then atomically publish one
manifest listing the current directories of every table. A failed job publishes nothing. Only one
writer at a time is supported.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from carryover.runtime.files import FileSystem
from carryover.runtime.scratch import new_scratch_dir
from carryover.runtime.threads import submit
from carryover.schemas import INPUT_SCHEMAS, OTHER_COLUMNS, REWRITTEN_TABLES
from carryover.sources.inputs import InputTables, scan_tables
from carryover.sources.manifest import Manifest, Part, StoredTable

_log = logging.getLogger(__name__)

_CONCURRENT_WRITES = 6
_SHARD_PARTITION_COLUMN = "of_shard"


class Warehouse:
    """Resolves tables by name to their published version, falling back to `data_dir`.

    Without a `store_dir`, results are written to scratch space, which makes any job a dry run.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self.inputs = InputTables(spark, data_dir)
        self.data_dir = self.inputs.place
        self._other_input_columns = cache(self.inputs.other_columns)
        store_dir = store_dir or new_scratch_dir(spark)
        self.files = FileSystem(spark, store_dir)
        self.store_dir = self.files.qualify(store_dir)
        self.manifest = Manifest.load(self.files, self.store_dir)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: str) -> bool:
        return name in self.manifest.tables or name in INPUT_SCHEMAS

    @property
    def marks(self) -> Mapping[str, int]:
        """The progress markers published so far."""
        return self.manifest.marks

    def reopen(self) -> Warehouse:
        """Return a new `Warehouse` on the same store, loaded from its latest manifest."""
        return Warehouse(self.spark, self.data_dir, self.store_dir)

    def exists(self, name: str) -> bool:
        """Return whether a table has been published or is an input table present in the source."""
        return name in self.manifest.tables or (
            name in INPUT_SCHEMAS and self.inputs.exists(name)
        )

    def describe(self, name: str) -> StoredTable:
        """Return a table's schema and current parts."""
        if name not in self:
            raise KeyError(f"{name} is no input table, and no job has published it")
        if name in self.manifest.tables:
            return self.manifest.tables[name]
        return StoredTable(INPUT_SCHEMAS[name], (Part(self.inputs.address(name), 0),))

    def read(self, name: str, extra_columns: str | None = None) -> DataFrame:
        """Read a table. `extra_columns` is DDL for more columns, null in parts that lack them."""
        return _scan_stored_table(self.spark, self.describe(name), extra_columns)

    def read_whole(self, name: str) -> DataFrame:
        """Read a table for rewriting, preserving its undeclared columns in a single struct."""
        table = replace(self.describe(name), other_columns=self.other_columns(name))
        return _scan_with_other_columns(self.spark, table)

    def other_columns(self, name: str) -> str:
        """Return the DDL for an input table's undeclared columns."""
        if name in self.manifest.tables:
            return self.manifest.tables[name].other_columns
        return (
            self._other_input_columns(name)
            if name in REWRITTEN_TABLES and self.exists(name)
            else ""
        )

    def read_added(self, name: str, extra_columns: str | None = None) -> DataFrame:
        """Like `read`, but return only the rows written by the latest release."""
        return _scan_stored_table(
            self.spark,
            self.describe(name).added_by(self.manifest.number),
            extra_columns,
        )

    @contextmanager
    def release(self, job: str) -> Iterator[Release]:
        """Open a multi-table transaction that publishes all changes on exit, or none on error."""
        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            release = Release(self, job, pool)
            yield release
            manifest = release.finish()
        manifest.publish(self.files, self.store_dir)
        self.manifest = manifest
        _log.info(
            "published release %d (%s) in %s", manifest.number, job, self.store_dir
        )

    def rewrite(self, name: str, df: DataFrame, job: str) -> DataFrame:
        """Publish `df` as a table's next version and read it back, excluding `OTHER_COLUMNS`."""
        with self.release(job) as release:
            release.replace(name, df)
        schema = df.drop(OTHER_COLUMNS).schema.toDDL()
        return _scan_stored_table(
            self.spark, replace(self.describe(name), schema=schema)
        )


class Release:
    """A transaction holding table changes that are not yet published.

    Writes start immediately and run concurrently. Reading a table through the release waits for its
    pending write and returns the new rows, with undeclared columns as in `Warehouse.read_whole`.
    """

    def __init__(self, warehouse: Warehouse, job: str, pool: ThreadPoolExecutor):
        self.job = job
        self.number = warehouse.manifest.number + 1
        self._warehouse = warehouse
        self._pool = pool
        self._changed: dict[str, Future[StoredTable]] = {}
        self._revised: dict[str, DataFrame] = {}
        self._marks: dict[str, int] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._revised:
            return self._revised[name]
        if name in self._changed:
            return _scan_with_other_columns(self._warehouse.spark, self._describe(name))
        return self._warehouse.read_whole(name)

    def __contains__(self, name: str) -> bool:
        return name in self._revised or name in self._changed or name in self._warehouse

    def read_added(self, name: str, extra_columns: str | None = None) -> DataFrame:
        """Read only the rows that this release wrote to a table."""
        added = self._describe(name).added_by(self.number)
        return _scan_stored_table(self._warehouse.spark, added, extra_columns)

    def parts(self, name: str) -> tuple[Part, ...]:
        """Return a table's parts, or an empty tuple if it doesn't exist yet."""
        return self._describe(name).parts if name in self else ()

    def is_unchanged_since(self, name: str, marker: str) -> bool:
        """Return whether a table has had no rows written since the release recorded in `marker`."""
        if name in self._revised or marker not in self._warehouse.marks:
            return False
        return all(
            part.release <= self._warehouse.marks[marker] for part in self.parts(name)
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the entire contents of a table with `df`."""
        self._write(name, df, (), by_shard=False)

    def revise(self, name: str, df: DataFrame) -> None:
        """Like `replace`, but defer the write so that multiple revisions cost a single rewrite."""
        self._revised[name] = df

    def append(self, name: str, df: DataFrame, *, by_shard: bool = False) -> None:
        """Append rows to a table, creating it if needed. `by_shard` writes one part per shard."""
        self._write(name, df, self.parts(name), by_shard)

    def replace_shards(
        self, name: str, df: DataFrame, shards: Sequence[int] | None
    ) -> None:
        """Replace the given shards (all if None). Those with no rows in `df` become empty."""
        parts = () if shards is None else self.parts(name)
        if any(part.shard is None for part in parts):
            raise ValueError(f"{name} is not stored by shard")
        self._write(
            name, df, tuple(p for p in parts if p.shard not in shards), by_shard=True
        )

    def drop_shard(self, name: str, shard: int) -> None:
        """Remove a shard's parts from a table without deleting their data files."""
        table = self._describe(name)
        retained_parts = tuple(part for part in table.parts if part.shard != shard)
        self._changed[name] = self._pool.submit(replace, table, parts=retained_parts)

    def mark(self, name: str, value: int) -> None:
        """Set a progress marker to be published atomically with the data."""
        self._marks[name] = value

    def finish(self) -> Manifest:
        """Flush deferred writes, wait for all writes and return the manifest to publish."""
        for name, df in list(self._revised.items()):
            self.replace(name, df)
        base_manifest = self._warehouse.manifest
        written_tables = {
            name: future.result() for name, future in self._changed.items()
        }
        return Manifest(
            self.number,
            self.job,
            base_manifest.tables | written_tables,
            base_manifest.marks | self._marks,
        )

    def _describe(self, name: str) -> StoredTable:
        if name in self._revised:
            self.replace(name, self._revised[name])
        if name in self._changed:
            return self._changed[name].result()
        return self._warehouse.describe(name)

    def _write(
        self, name: str, df: DataFrame, retained_parts: tuple[Part, ...], by_shard: bool
    ) -> None:
        self._revised.pop(name, None)
        output_dir = (
            f"{self._warehouse.store_dir}/{name}/{self.number:06d}-{uuid4().hex[:12]}"
        )
        if OTHER_COLUMNS in df.columns:
            df = df.select("*", f"{OTHER_COLUMNS}.*").drop(OTHER_COLUMNS)

        def write() -> StoredTable:
            if by_shard:
                sharded_df = df.withColumn(_SHARD_PARTITION_COLUMN, col("shard"))
                sharded_df.write.partitionBy(_SHARD_PARTITION_COLUMN).parquet(
                    output_dir
                )
                new_parts = self._shard_parts(output_dir)
            else:
                df.write.parquet(output_dir)
                new_parts = (Part(output_dir, self.number),)
            schema = INPUT_SCHEMAS.get(name) or df.schema.toDDL()
            return StoredTable(
                schema, retained_parts + new_parts, self._warehouse.other_columns(name)
            )

        self._changed[name] = submit(self._pool, df.sparkSession, write)

    def _shard_parts(self, output_dir: str) -> tuple[Part, ...]:
        prefix = f"{_SHARD_PARTITION_COLUMN}="
        return tuple(
            Part(entry.path, self.number, int(entry.name.removeprefix(prefix)))
            for entry in self._warehouse.files.glob(f"{output_dir}/{prefix}*")
        )


def _scan_stored_table(
    spark: SparkSession, table: StoredTable, extra_columns: str | None = None
) -> DataFrame:
    schema = f"{table.schema}, {extra_columns}" if extra_columns else table.schema
    return scan_tables(spark, [part.path for part in table.parts], schema)


def _scan_with_other_columns(spark: SparkSession, table: StoredTable) -> DataFrame:
    df = _scan_stored_table(spark, table, table.other_columns)
    if not table.other_columns:
        return df
    undeclared_columns = [
        df[f"`{name}`"] for name in StructType.fromDDL(table.other_columns).names
    ]
    return df.withColumn(OTHER_COLUMNS, struct(*undeclared_columns)).drop(
        *undeclared_columns
    )
