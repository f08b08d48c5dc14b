"""Jobs that ingest a delivery and profile its extracts before staging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from carryover.functions.fields import count_null_tokens
from carryover.model import ACCUMULATOR, FEEDS, RAW_EXTRACT, VALID_EXTRACT, Feed
from carryover.operators.extracts import Extracts, parse_with_null_as_zero
from carryover.operators.frames import filter_by_feed, union_all
from carryover.operators.records import is_accepted, is_blank, is_rejected, parse_lines
from carryover.plans.audit import FILE_COLUMNS, get_latest_rejects, quarantine
from carryover.rules import DEFAULT_RULES, MigrationRules
from carryover.schemas import INPUT_SCHEMAS
from carryover.sources.landing import list_empty_files, find_landed_files, read_lines
from carryover.sources.warehouse import Warehouse


def open_extracts(
    warehouse: Warehouse,
    feeds: Sequence[Feed] = FEEDS,
    shards: Sequence[int] | None = None,
    landing_dir: str | None = None,
    rules: MigrationRules = DEFAULT_RULES,
) -> Extracts:
    """Read extracts from `landing_dir` if given, otherwise from the ingested `file_lines` table.

    Every requested shard must have an extract for each feed. If `shards` is omitted, all delivered
    shards are used.
    """
    requested_shards = None if shards is None else rules.check_shards(shards)
    if landing_dir is None:
        lines = warehouse["file_lines"]
    else:
        kinds = (RAW_EXTRACT, VALID_EXTRACT)
        landed_files = find_landed_files(
            warehouse.spark, landing_dir, rules, feeds, kinds, requested_shards
        )
        lines = read_lines(warehouse.spark, landed_files)
    extracts = Extracts.find(lines)
    if requested_shards is not None:
        for feed in feeds:
            extracts = extracts.only(feed, requested_shards)
    return extracts


def ingest_landing_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    landing_dir: str,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest all extract and chunk files in a landing directory into the `file_lines` table.

    Subsequent jobs on the same store read the delivery from this single columnar copy.
    """
    landed_files = find_landed_files(spark, landing_dir, rules)
    empty_files_df = spark.createDataFrame(
        list_empty_files(landed_files), INPUT_SCHEMAS["chunk_listing"]
    )
    warehouse = Warehouse(spark, data_dir, store_dir)
    with warehouse.release("ingest_landing_files") as release:
        release.replace("file_lines", read_lines(spark, landed_files))
        release.replace("chunk_listing", empty_files_df)
    return warehouse["file_lines"]


def extract_intake_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count blank, accepted and rejected records per extract file, and flag the current files.

    Superseded files are included, and a header-only file has zero counts.
    """
    extracts = open_extracts(Warehouse(spark, data_dir, store_dir))
    is_record = col("line_no") > 1

    def count_records_per_file(feed: Feed) -> DataFrame:
        return (
            parse_lines(filter_by_feed(extracts.lines, feed), feed.layout)
            .groupBy(*FILE_COLUMNS, extracts.is_current(feed).alias("is_current"))
            .agg(
                count_if(is_record).alias("n_records"),
                count_if(is_record & is_blank()).alias("n_blank"),
                count_if(is_record & is_accepted()).alias("n_accepted"),
                count_if(is_record & is_rejected()).alias("n_rejected"),
            )
        )

    return union_all(map(count_records_per_file, FEEDS))


def quarantine_extract_rejects(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Write every current extract line that can't be staged to its feed's quarantine table.

    Returns the raw lines with their source location and rejection reason.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    extracts = open_extracts(warehouse)
    with warehouse.release("quarantine_extract_rejects") as release:
        for feed in FEEDS:
            quarantine(release, feed, extracts.parse(feed, rules))
    return get_latest_rejects(warehouse).drop("kind")


def recover_null_token_records(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the accumulator records that become well-formed when the `null` token is read as zero.

    These are the records that the `null_token_is_zero` rule would add to staging.
    """
    lines = open_extracts(Warehouse(spark, data_dir, store_dir)).current_lines(
        ACCUMULATOR
    )
    lines_with_counts = lines.withColumn("n_replaced", count_null_tokens("line_text"))
    parsed_df = parse_with_null_as_zero(
        lines_with_counts.filter("n_replaced > 0"), ACCUMULATOR
    )
    return parsed_df.filter(is_accepted()).select(
        "file_path",
        "line_no",
        "n_replaced",
        "subskey",
        "cumulateid",
        "amount",
        "preamount",
    )
