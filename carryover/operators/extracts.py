"""Parse legacy extract lines into staged records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from carryover.functions.amounts import has_type_in, to_whole_units
from carryover.functions.fields import decode_flag, is_known_mask, zero_null_tokens
from carryover.functions.times import clean_time
from carryover.model import ACCUMULATOR, BALANCE, RAW_EXTRACT, VALID_EXTRACT, Feed
from carryover.operators.frames import filter_by_shards, filter_by_feed
from carryover.operators.records import is_accepted, parse_lines
from carryover.rules import DEFAULT_RULES, MigrationRules


class MissingExtractError(FileNotFoundError):
    """Raised when a requested shard has neither a raw nor a validated extract."""


@dataclass(frozen=True)
class Extracts:
    """The extract lines of a delivery, and the extract kinds available for each feed and shard.

    `scope` lists the shards that the delivery covers, or is None if it covers all shards.
    """

    lines: DataFrame
    copies: frozenset[tuple[str, int, str]]
    scope: Sequence[int] | None = None

    @classmethod
    def find(cls, file_lines: DataFrame) -> Extracts:
        """Find the extracts in `file_lines`. Runs one job to collect a row per feed, shard and kind."""
        lines = file_lines.filter(col("kind").isin(RAW_EXTRACT, VALID_EXTRACT))
        copies = lines.select("feed", "shard", "kind").distinct().collect()
        return cls(lines, frozenset(map(tuple, copies)))

    def shards(self, feed: Feed, kind: str | None = None) -> list[int]:
        """Return the shards that have an extract for the feed, optionally of a specific kind."""
        return sorted(
            {s for f, s, k in self.copies if f == feed.name and kind in (None, k)}
        )

    def only(self, feed: Feed, shards: Sequence[int]) -> Extracts:
        """Filter to the given shards, each of which must have an extract for the feed."""
        missing_shards = sorted(set(shards) - set(self.shards(feed)))
        if missing_shards:
            raise MissingExtractError(
                f"no {feed.name} extract for the shards {missing_shards}"
            )
        copies = frozenset((f, s, k) for f, s, k in self.copies if s in shards)
        return Extracts(filter_by_shards(self.lines, shards), copies, shards)

    def is_current(self, feed: Feed) -> Column:
        """Return whether a file is current: a validated extract supersedes its shard's raw one."""
        validated_shards = self.shards(feed, VALID_EXTRACT)
        return (col("kind") == VALID_EXTRACT) | ~col("shard").isin(validated_shards)

    def current_lines(self, feed: Feed) -> DataFrame:
        """Return the lines of the feed's current files, always skipping line 1 as a header row."""
        return (
            filter_by_feed(self.lines, feed)
            .filter(self.is_current(feed))
            .filter("line_no > 1")
        )

    def parse(self, feed: Feed, rules: MigrationRules = DEFAULT_RULES) -> DataFrame:
        """Parse every current line into typed fields, a decoded flag and a reject `reason`."""
        lines = self.current_lines(feed)
        if feed is ACCUMULATOR and rules.null_token_is_zero:
            return parse_with_null_as_zero(lines, feed)
        return parse_extract(lines, feed)

    def records(self, feed: Feed, rules: MigrationRules = DEFAULT_RULES) -> DataFrame:
        """Return the well-formed current records, typed but not yet scaled or cleaned."""
        return self.parse(feed, rules).filter(is_accepted())


def parse_extract(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse extract lines and decode their flag.

    A balance with one of the two known masks gets the placeholder resource 0.
    """
    has_placeholder = is_known_mask("interflagset") if feed is BALANCE else lit(False)
    return parse_lines(lines, feed.layout).withColumns(
        {
            "interflagset": decode_flag("interflagset"),
            "brm_res_id": when(has_placeholder, expr("0L")),
        }
    )


def parse_with_null_as_zero(lines: DataFrame, feed: Feed) -> DataFrame:
    """Run `parse_extract` with inner `null` tokens read as 0, keeping the original `line_text`."""
    zero_filled_df = lines.withColumns(
        {"_arrived": col("line_text"), "line_text": zero_null_tokens("line_text")}
    )
    return (
        parse_extract(zero_filled_df, feed)
        .withColumn("line_text", col("_arrived"))
        .drop("_arrived")
    )


def scale_amounts(balances: DataFrame, balance_types: Iterable[int]) -> DataFrame:
    """Convert both amounts of the given balance types from ten-thousandths to whole units."""
    should_scale = has_type_in(balance_types)
    return balances.withColumns(
        {
            name: to_whole_units(col(name), should_scale)
            for name in ("amount0", "amount1")
        }
    )


def to_staged_records(
    records: DataFrame, feed: Feed, rules: MigrationRules = DEFAULT_RULES
) -> DataFrame:
    """Scale and clean typed records, keeping the source file and line number for lineage."""
    staged_df = records.select(
        "shard", *feed.layout.fields, "brm_res_id", "file_path", "line_no"
    )
    staged_df = staged_df.withColumns(
        {name: clean_time(name) for name in ("applytime", "expiretime")}
    )
    return (
        scale_amounts(staged_df, rules.scaled_types) if feed is BALANCE else staged_df
    )
