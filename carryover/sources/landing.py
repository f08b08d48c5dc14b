"""Read landed text files as numbered lines with the `file_lines` schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from carryover.model import FEEDS, RAW_EXTRACT, VALID_EXTRACT, Feed
from carryover.operators.frames import union_all
from carryover.operators.skew import broadcast_if_small
from carryover.rules import DEFAULT_RULES, MigrationRules
from carryover.runtime.files import FileEntry, FileSystem
from carryover.runtime.scratch import materialize
from carryover.schemas import INPUT_SCHEMAS


@dataclass(frozen=True)
class FileSet:
    """Files of one feed, kind and shard, each identified by its last `depth` path components."""

    feed: str
    kind: str
    shard: int
    files: Sequence[FileEntry]
    depth: int


def find_landed_files(
    spark: SparkSession,
    landing_dir: str,
    rules: MigrationRules = DEFAULT_RULES,
    feeds: Sequence[Feed] = FEEDS,
    kinds: Sequence[str] | None = None,
    shards: Sequence[int] | None = None,
) -> list[FileSet]:
    """List files matching `rules.landing_patterns`, by default for all feeds, kinds and shards."""
    fs = FileSystem(spark, landing_dir)
    if not fs.exists(landing_dir):
        raise FileNotFoundError(f"there is no landing folder {landing_dir}")
    combinations = product(
        feeds, kinds or rules.landing_patterns, shards or rules.shards
    )
    file_sets = []
    for feed, kind, shard in combinations:
        pattern = rules.landing_patterns[kind].format(feed=feed.name, shard=shard)
        matching_files = fs.glob(f"{landing_dir}/{pattern}")
        file_sets.append(
            FileSet(
                feed.name, kind, shard, matching_files, depth=pattern.count("/") + 1
            )
        )
    return file_sets


def read_lines(spark: SparkSession, file_sets: Sequence[FileSet]) -> DataFrame:
    """Read every line with its line number, preserving carriage returns and blank lines."""
    scans = [
        _scan_file_set(spark, file_set) for file_set in file_sets if file_set.files
    ]
    dfs = [_add_line_numbers(union_all(scans))] if scans else []
    placeholder_lines = _placeholder_lines_for_empty_extracts(file_sets)
    if placeholder_lines or not dfs:
        dfs.append(
            spark.createDataFrame(placeholder_lines, INPUT_SCHEMAS["file_lines"])
        )
    return union_all(dfs)


def read_unnumbered_lines(
    spark: SparkSession, file_sets: Sequence[FileSet]
) -> DataFrame:
    """Like `read_lines`, but omit `line_no` to avoid materializing the lines."""
    empty_df = spark.createDataFrame([], INPUT_SCHEMAS["file_lines"]).drop("line_no")
    scans = [
        _scan_file_set(spark, file_set) for file_set in file_sets if file_set.files
    ]
    return union_all(scans).select(*empty_df.columns) if scans else empty_df


def list_empty_files(file_sets: Sequence[FileSet]) -> list[tuple]:
    """Return the relative path, feed, kind and shard of each zero-byte file."""
    return [
        (
            "/".join(file.path.split("/")[-file_set.depth :]),
            file_set.feed,
            file_set.kind,
            file_set.shard,
        )
        for file_set in file_sets
        for file in file_set.files
        if file.size == 0
    ]


def _add_line_numbers(scanned_df: DataFrame) -> DataFrame:
    """Number each line by its position in its split plus the line count of the file's earlier splits.

    This lets many tasks read a large file in parallel. The scan is materialized to keep the
    nondeterministic positions stable.
    """
    lines_df = materialize(scanned_df)
    file_window = Window.partitionBy("file_path").orderBy("split")
    offsets_df = (
        lines_df.groupBy("file_path", "split")
        .agg(count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .withColumn("shift", F.sum("n_lines").over(file_window) - col("last_position"))
        .select("file_path", "split", "shift")
    )
    return lines_df.join(
        broadcast_if_small(offsets_df), ["file_path", "split"]
    ).selectExpr(
        "file_path", "position + shift AS line_no", "feed", "kind", "shard", "line_text"
    )


def _scan_file_set(spark: SparkSession, file_set: FileSet) -> DataFrame:
    path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    return spark.read.text([file.path for file in file_set.files], lineSep="\n").select(
        expr(f"substring_index({path_expr}, '/', -{file_set.depth}) AS file_path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        lit(file_set.feed).alias("feed"),
        lit(file_set.kind).alias("kind"),
        lit(file_set.shard).alias("shard"),
        col("value").alias("line_text"),
    )


def _placeholder_lines_for_empty_extracts(file_sets: Sequence[FileSet]) -> list[tuple]:
    """Return a blank header line for each zero-byte extract, so it still counts as delivered."""
    extracts = [
        file_set
        for file_set in file_sets
        if file_set.kind in (RAW_EXTRACT, VALID_EXTRACT)
    ]
    return [(path, 1, *metadata, "") for path, *metadata in list_empty_files(extracts)]
