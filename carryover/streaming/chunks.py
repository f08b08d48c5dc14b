"""Streaming jobs for chunk lines, which arrive as Parquet files with the `file_lines` schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from carryover.model import FEEDS, HEADERS, TARGETS
from carryover.operators.admission import (
    ALREADY_LOADED,
    REPEATED_KEY,
    select_accepted_rows,
    validate_chunks,
)
from carryover.operators.frames import filter_by_feed, union_all
from carryover.operators.records import is_accepted, parse_chunks
from carryover.plans.audit import REJECT_COLUMNS, quarantine
from carryover.sources.warehouse import Release, Warehouse
from carryover.streaming.runner import StreamSpec, run_stream
from carryover.streaming.tables import KeyedTable

LOAD_COUNTS = "streamed/load_tallies"
HEADER_SUB_COUNTS = KeyedTable("streamed/pairings", ("feed", "obj_id0", "resource_id"))


def stream_load_chunks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Append incoming chunk lines from both feeds to the billing tables, exactly once per key.

    Malformed and rejected lines are quarantined, and no corrections are applied. Returns cumulative
    counts of well-formed lines loaded and rejected, per kind and resource.
    """
    stream = StreamSpec("load_chunks", "file_lines", _load_batch)
    counts_df = run_stream(Warehouse(spark, data_dir, store_dir), stream, inbox_dir)[
        LOAD_COUNTS
    ]
    return counts_df.groupBy("kind", "resource_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_loaded").alias("n_loaded"),
        expr("sum(n_lines - n_loaded) AS n_refused"),
    )


def stream_unpaired_chunk_rows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Return the balance groups and resources with only header or only sub-balance lines so far.

    Matching lines can arrive arbitrarily late. The state is two counters per key, whereas a
    stream-stream join would have to retain every line.
    """
    stream = StreamSpec(
        "unpaired_chunk_rows",
        "file_lines",
        HEADER_SUB_COUNTS.upsert,
        _count_headers_and_subs,
    )
    counts_df = HEADER_SUB_COUNTS.read(
        run_stream(Warehouse(spark, data_dir, store_dir), stream, inbox_dir)
    )
    return counts_df.filter("n_headers = 0 OR n_subs = 0").selectExpr(
        *HEADER_SUB_COUNTS.key,
        "if(n_headers = 0, 'header', 'sub_balance') AS lacking",
        "n_headers + n_subs AS n_lines",
    )


def _load_batch(release: Release, lines: DataFrame) -> None:
    validated_dfs = validate_chunks(release, lines)
    for target in TARGETS:
        release.append(
            target.table, select_accepted_rows(validated_dfs[target], target)
        )
    results_df = union_all(
        validated_dfs[target].selectExpr(
            *REJECT_COLUMNS, f"{target.resource} AS resource_id"
        )
        for target in TARGETS
    )
    for feed in FEEDS:
        quarantine(release, feed, filter_by_feed(results_df, feed))
    counts_df = (
        results_df.filter(
            is_accepted() | col("reason").isin(ALREADY_LOADED, REPEATED_KEY)
        )
        .groupBy("kind", "resource_id")
        .agg(count("*").alias("n_lines"), count_if(is_accepted()).alias("n_loaded"))
    )
    release.append(LOAD_COUNTS, counts_df)


def _count_headers_and_subs(lines: DataFrame) -> DataFrame:
    parsed_df = union_all(
        parse_chunks(lines, target)
        .filter(is_accepted())
        .selectExpr("feed", "obj_id0", f"{target.resource} AS resource_id", "kind")
        for target in TARGETS
    )
    is_header = col("kind") == HEADERS.kind
    return parsed_df.groupBy(*HEADER_SUB_COUNTS.key).agg(
        count_if(is_header).alias("n_headers"), count_if(~is_header).alias("n_subs")
    )
