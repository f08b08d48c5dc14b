"""Resolve input tables from a directory of Parquet tables or by name from a catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from carryover.operators.frames import append_rows
from carryover.runtime.files import FileSystem
from carryover.schemas import INPUT_SCHEMAS

_CATALOG_PREFIX = "catalog:"


def build_catalog_address(*namespaces: str) -> str:
    """Build an address to pass instead of a directory so a job reads from catalog namespaces."""
    return _CATALOG_PREFIX + ",".join(namespaces)


class InputTables:
    """Input tables at `<directory>/<name>.parquet` or in `catalog:<namespace>,<namespace>,...`."""

    def __init__(self, spark: SparkSession, place: str):
        self._spark = spark
        self._files = (
            None if place.startswith(_CATALOG_PREFIX) else FileSystem(spark, place)
        )
        self.place = self._files.qualify(place) if self._files else place

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return (
            self._files.exists(self.address(name))
            if self._files
            else bool(self._find(name))
        )

    def address(self, name: str) -> str:
        """Return a table's path, or its catalog address in the first namespace that contains it."""
        if self._files:
            return f"{self.place}/{name}.parquet"
        if qualified_name := self._find(name):
            return _CATALOG_PREFIX + qualified_name
        raise KeyError(f"there is no table {name} in {self.place}")

    def other_columns(self, name: str) -> str:
        """Return the DDL for a table's columns that are not declared in `INPUT_SCHEMAS`."""
        address = self.address(name)
        reader = self._spark.read.option("mergeSchema", True)
        df = (
            reader.parquet(address)
            if self._files
            else _read_catalog_table(self._spark, address)
        )
        declared_columns = StructType.fromDDL(INPUT_SCHEMAS[name]).names
        undeclared_schema = StructType(
            [field for field in df.schema if field.name.lower() not in declared_columns]
        )
        return undeclared_schema.toNullable().toDDL()

    def _find(self, name: str) -> str | None:
        candidates = (
            f"{namespace}.{name}"
            for namespace in self.place.removeprefix(_CATALOG_PREFIX).split(",")
        )
        return next(filter(self._spark.catalog.tableExists, candidates), None)


def scan_tables(
    spark: SparkSession, addresses: Sequence[str], schema: str
) -> DataFrame:
    """Union Parquet directories and catalog tables under `schema`. Missing columns are null."""
    parquet_paths = [
        address for address in addresses if not address.startswith(_CATALOG_PREFIX)
    ]
    df = spark.read.load(parquet_paths, "parquet", schema)
    for address in addresses:
        if address.startswith(_CATALOG_PREFIX):
            table_df = _read_catalog_table(spark, address)
            available_columns = {name.lower() for name in table_df.columns}
            fields = (
                field for field in df.schema if field.name.lower() in available_columns
            )
            cast_columns = (
                col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in fields
            )
            df = append_rows(df, table_df.select(*cast_columns))
    return df


def _read_catalog_table(spark: SparkSession, address: str) -> DataFrame:
    return spark.table(address.removeprefix(_CATALOG_PREFIX))
