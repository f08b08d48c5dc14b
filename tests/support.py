"""Helpers to write small input tables and to compare results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from carryover.schemas import INPUT_SCHEMAS

_STDOUT_LOCK = Lock()
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(24,4)": pa.decimal128(24, 4),
    "decimal(30,8)": pa.decimal128(30, 8),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to `data_dir` as Parquet; omitted tables are written empty."""
    assert set(tables) <= set(INPUT_SCHEMAS)
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        column_defs = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            (column, _ARROW_TYPES[sql_type]) for column, sql_type in column_defs
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_file_rows(
    feed: str, kind: str, shard: int, *lines: str, name: str = "0"
) -> list[tuple]:
    """Build the `file_lines` rows for a single file."""
    path = f"{feed}/{kind}{shard}_{name}"
    return [
        (path, line_no, feed, kind, shard, line)
        for line_no, line in enumerate(lines, 1)
    ]


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in collected
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `explain`. Holds a lock because stdout is shared across threads."""
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def local_path(uri: str) -> Path:
    """Convert a store's `file:` URI to a local path."""
    return Path(uri.removeprefix("file:"))
