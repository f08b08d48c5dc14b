"""Write and list chunks: headerless, pipe-delimited files in a fixed directory for an external loader.

New files are staged outside the directory and then renamed into it. Superseded files are archived
under `<directory>.history` rather than deleted, so a search of the directory doesn't find them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from itertools import product
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit

from carryover.functions.fields import format_record
from carryover.model import HEADERS, SUB_BALANCES, TARGETS, Feed, TargetTable
from carryover.operators.frames import union_all
from carryover.operators.running import with_row_number, with_sliced_row_number
from carryover.operators.skew import NO_HOT_KEYS
from carryover.rules import MigrationRules
from carryover.runtime.files import FileEntry, FileSystem
from carryover.sources.landing import FileSet

_CONCURRENT_RENAMES = 16


def with_line_text(df: DataFrame, target: TargetTable) -> DataFrame:
    """Add a `line_text` column with each row serialized as a chunk line."""
    return df.withColumn("line_text", format_record(target.fields))


def prepared_chunks_dir(store_dir: str, feed_name: str) -> str:
    """Return the store directory that holds a feed's prepared chunks."""
    return f"{store_dir}/out/{feed_name}"


def publish_chunks(
    dfs_by_target: Mapping[TargetTable, DataFrame],
    feed: Feed,
    output_dir: str,
    shards: Sequence[int] | None,
    rules: MigrationRules,
) -> None:
    """Replace the chunks in `output_dir` for the given tables and shards (all shards if None).

    Files are named `<prefix><shard>_NN.dat`, and all but a shard's last have `rules.chunk_lines`
    lines. Lines are sorted by legacy owner key, so the output is independent of Spark partitioning
    and the lowest owner key wins a key conflict on load. Other files in the directory are untouched.
    """

    def build_lines(target: TargetTable) -> DataFrame:
        owner = (
            col(feed.owner_key)
            if feed.owner_key in dfs_by_target[target].columns
            else lit(None)
        )
        file_prefix = concat(lit(rules.chunk_prefixes[target.kind]), "shard")
        return with_line_text(dfs_by_target[target], target).select(
            file_prefix.alias("series"), owner.alias("owner"), "line_text"
        )

    lines_df = union_all(map(build_lines, dfs_by_target))
    sort_columns = ["owner", "line_text"]
    chunk_id = expr(f"printf('%012d', (position - 1) div {rules.chunk_lines}) AS chunk")
    # A single task writes each file, so it can also number one file's worth of rows.
    # Headers never outnumber their sub-balances, so one count covers both tables.
    if (
        dfs_by_target.get(SUB_BALANCES) or dfs_by_target[HEADERS]
    ).count() <= rules.chunk_lines:
        numbered_df = with_row_number(
            lines_df, "position", per=["series"], order=sort_columns, hot=NO_HOT_KEYS
        )
        chunks_df = numbered_df.select("*", chunk_id)
    else:
        numbered_df = with_sliced_row_number(
            lines_df, "position", per=["series"], order=sort_columns
        )
        chunks_df = numbered_df.select("*", chunk_id).repartition("series", "chunk")
    writer = (
        chunks_df.sortWithinPartitions("series", "chunk", "position")
        .select("series", "chunk", "line_text")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("series", "chunk")
    )
    prefix_pattern = "|".join(
        re.escape(rules.chunk_prefixes[target.kind]) for target in dfs_by_target
    )
    shard_pattern = "[0-9]+" if shards is None else "|".join(map(str, shards))
    fs = FileSystem(lines_df.sparkSession, output_dir, checksums=False)
    with fs.working_folder(_history_dir(output_dir)) as staging_dir:
        writer.mode("append").text(staging_dir)
        parts_by_name = {}
        for series_dir in fs.glob(f"{staging_dir}/series=*"):
            parts = fs.glob(f"{series_dir.path}/chunk=*/part-*")
            parts_by_name |= _assign_file_names(
                series_dir.name.removeprefix("series="), parts
            )
        _replace_files(
            fs,
            output_dir,
            parts_by_name,
            rf"({prefix_pattern})({shard_pattern})_[0-9]+\.dat",
        )


def export_chunks(
    df: DataFrame, target: TargetTable, output_dir: str, rules: MigrationRules
) -> list[str]:
    """Replace the export in `output_dir` with `df`, in files of at most `rules.chunk_lines` lines.

    Partitions are written as is, without a shuffle. Returns the paths of the new files.
    """
    fs = FileSystem(df.sparkSession, output_dir)
    prefix = rules.chunk_prefixes[target.kind]
    writer = with_line_text(df, target).select("line_text").write.mode("append")
    with fs.working_folder(_history_dir(output_dir)) as staging_dir:
        writer.option("maxRecordsPerFile", rules.chunk_lines).text(staging_dir)
        parts_by_name = _assign_file_names(
            prefix, [part for part in fs.glob(f"{staging_dir}/part-*") if part.size]
        )
        _replace_files(
            fs, output_dir, parts_by_name, rf"{re.escape(prefix)}_[0-9]+\.dat"
        )
    return [f"{output_dir}/{name}" for name in parts_by_name]


def find_chunks(
    spark: SparkSession,
    chunk_dir: str,
    feed: Feed,
    shards: Sequence[int] | None,
    rules: MigrationRules,
) -> list[FileSet]:
    """List the chunk files in a feed's directory, grouped by target table and shard."""
    fs = FileSystem(spark, chunk_dir)
    if not fs.exists(chunk_dir):
        raise FileNotFoundError(f"there is no folder of chunks {chunk_dir}")

    def find_file_set(kind: str, shard: int) -> FileSet:
        matching_files = fs.glob(
            f"{chunk_dir}/{rules.chunk_prefixes[kind]}{shard}_*.dat"
        )
        return FileSet(feed.name, kind, shard, matching_files, depth=2)

    return [
        find_file_set(target.kind, shard)
        for target, shard in product(TARGETS, shards or rules.shards)
    ]


def _history_dir(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}.history"


def _assign_file_names(prefix: str, parts: Sequence[FileEntry]) -> dict[str, FileEntry]:
    """Assign sequential names to part files, zero-padded so that they sort in numeric order."""
    width = max(2, len(str(len(parts) - 1)))
    return {f"{prefix}_{index:0{width}d}.dat": part for index, part in enumerate(parts)}


def _replace_files(
    fs: FileSystem,
    output_dir: str,
    parts_by_name: Mapping[str, FileEntry],
    superseded_pattern: str,
) -> None:
    """Archive existing files whose names match `superseded_pattern`, then move in the new files."""

    def move_all(moves: Iterable[tuple[str, str]]) -> None:
        with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
            list(pool.map(lambda move: fs.move(*move), moves))

    fs.make_folder(output_dir)
    if old_files := [
        file
        for file in fs.glob(f"{output_dir}/*")
        if re.fullmatch(superseded_pattern, file.name)
    ]:
        archive_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        archive_dir = f"{_history_dir(output_dir)}/superseded-{archive_id}"
        fs.make_folder(archive_dir)
        move_all(
            (file.path, f"{archive_dir}/{file.name}.superseded") for file in old_files
        )
    move_all(
        (part.path, f"{output_dir}/{name}") for name, part in parts_by_name.items()
    )
