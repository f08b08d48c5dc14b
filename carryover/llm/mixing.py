"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order and repeated up to the allowed limit,
and the resulting stream is split into equal blocks. The mix has a fixed number of block slots
("seats" in apportionment terms). Seats go to the highest quotients,
`target / (2 * seats already allocated + 1)`, and are assigned to shards in that order. Every
shard, and every prefix of the shard sequence, therefore matches the target proportions in whole
blocks. Each source then fills its seats with consecutive blocks from a seeded starting block.

Only DataFrame expressions are used, and no source is ever sorted or summed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from carryover.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    extract_all_matches,
    null_to_empty,
)
from carryover.llm.tables import read_table, repartition_evenly
from carryover.operators.running import (
    with_row_number,
    with_sliced_row_number,
    with_sliced_running_aggregate,
)
from carryover.runtime.scratch import materialize

# Shrink blocks until sources average this many, so a small corpus is mixed just as precisely.
_MIN_BLOCKS = 1000
_QUOTIENTS_PER_ROW = 256


@dataclass(frozen=True)
class MixSettings:
    """Size, block and shard settings for a mix.

    The mix targets `share` times the corpus word count and uses each word at most `max_repeats`
    times.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 1024
    blocks_per_shard: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    `documents` holds each input row's `offset` in its source's stream. `seats` has one row per
    block in the mix. `excerpts` has one row per document segment in those blocks, with its `shard`.
    Sources are keyed by `origin`, a struct that wraps the source name to make joins null-safe.
    """

    documents: DataFrame
    seats: DataFrame
    excerpts: DataFrame
    block_words: int

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` per `shard` and `source`."""
        return self.seats.groupBy("shard", "origin.source").agg(
            count("*").alias("blocks")
        )

    def taken(self) -> DataFrame:
        """Return each input row's `size`, source size and target, and words sampled (`taken`)."""
        totals = self.excerpts.groupBy("origin", "offset").agg(
            F.sum("n_words").alias("taken")
        )
        non_empty_docs = self.documents.filter("size > 0").join(
            totals, ["origin", "offset"], "left"
        )
        empty_docs = self.documents.filter("size = 0")
        return non_empty_docs.unionByName(empty_docs, allowMissingColumns=True).select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "origin.source",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs`, repeated once for each time they are sampled.

        `docs` must be the DataFrame the mix was planned from. Only the few documents at the start
        or end of a source's block range are trimmed to the sampled words. Documents with no words
        are never sampled.
        """
        # Blocks selected after wrapping around the stream can only hold a prefix of a document.
        wrapped = col("wrapped")
        n_words = col("n_words")
        spans = self.excerpts.groupBy("row_key", "offset", "size", "repeat").agg(
            F.sum(when(wrapped, n_words).otherwise(0)).cast("int").alias("n_head"),
            F.min(when(~wrapped, col("first_word"))).cast("int").alias("first_word"),
            F.sum(n_words).cast("int").alias("n_words"),
        )
        keyed_docs = docs.select(
            _row_key(docs).alias("row_key"), struct("*").alias("row")
        )
        words = extract_all_matches("row.text", f"{WORD_PATTERN}{WHITESPACE_PATTERN}*")
        remaining_words = F.slice(
            words, zeroifnull("first_word") + 1, n_words - col("n_head")
        )
        trimmed_text = array_join(
            concat(F.slice(words, 1, col("n_head")), remaining_words), ""
        )
        text = when(n_words == col("size"), col("row.text")).otherwise(trimmed_text)
        return (
            keyed_docs.dropDuplicates(["row_key"])
            .join(spans, "row_key")
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `source`, `text`) using `weights` (`source`, `weight`).

    A null source is treated as a regular source, and sources without a positive weight are not
    sampled. Null text counts as zero words. Every row counts as a document, including duplicate
    rows and rows with a duplicate or null id. Ties between quotients go to the source that sorts
    first. The plan depends on the seed, but not on partitioning or row order. Empty input produces
    an empty mix.
    """
    doc_sizes = materialize(
        docs.select(
            _row_key(docs).alias("row_key"),
            struct("source").alias("origin"),
            regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
    )
    sources = materialize(
        _with_target_word_counts(
            _aggregate_weighted_sources(doc_sizes, weights), settings
        )
    )
    n_sources, target_words = sources.agg(count("*"), F.round(F.sum("target"))).first()
    target_words = int(target_words or 0)
    block_words = max(
        1, min(settings.block_words, target_words // max(1, n_sources * _MIN_BLOCKS))
    )

    capacity = expr(f"source_size * {settings.max_repeats} div {block_words}")
    source_targets = sources.select(
        "origin", col("target").alias("votes"), capacity.alias("capacity")
    )
    seats = apportion_seats(
        source_targets, round(target_words / block_words)
    ).withColumn("shard", expr(f"(place - 1) div {settings.blocks_per_shard}"))

    seeded_order = [xxhash64(lit(settings.seed), "row_key.doc_id"), "row_key"]
    end_offsets = with_sliced_running_aggregate(
        doc_sizes, "end", F.sum, col("size"), per=["origin"], order=seeded_order
    )
    documents = materialize(
        end_offsets.selectExpr("row_key", "origin", "size", "end - size AS offset")
    ).join(sources, "origin")
    excerpts = _split_into_blocks(documents, block_words, settings.max_repeats).join(
        _select_blocks(seats, settings.seed), ["origin", "block"]
    )
    return MixPlan(documents, seats, excerpts, block_words)


def apportion_seats(parties: DataFrame, n_seats: int) -> DataFrame:
    """Allocate seats to `parties` (`origin`, `votes`, `capacity`) using the Sainte-Lague method.

    Returns one row per allocated seat, with its zero-based index within the party (`seat`) and
    its one-based overall rank (`place`).
    """
    range_starts = sequence(lit(0), col("capacity") - 1, lit(_QUOTIENTS_PER_ROW))
    ranges = parties.filter("votes > 0 AND capacity > 0").withColumn(
        "first", explode(range_starts)
    )
    range_end = least(col("first") + _QUOTIENTS_PER_ROW, col("capacity")) - 1
    candidate_seats = repartition_evenly(ranges, "origin", "first").select(
        *parties.columns, explode(sequence("first", range_end)).alias("seat")
    )
    quotient = col("votes") / (2 * col("seat") + 1)
    ranked = with_sliced_row_number(
        candidate_seats, "place", order=[quotient.desc(), "origin", "seat"]
    )
    return ranked.filter(col("place") <= n_seats)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from `cycle` round-robin to the sources in code point order, nulls last."""
    sources = docs.select("source", lit(0).alias("all")).distinct()
    ranked = with_row_number(
        sources, "rank", per=["all"], order=[asc_nulls_last("source")]
    )
    cycle_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select("source", lit(list(cycle))[cycle_index].alias("weight"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1))).taken()


def _row_key(docs: DataFrame) -> Column:
    """Build a key from `doc_id` and a content hash to distinguish rows that share an id.

    Columns other than `text` are cast to string so that any data type can be hashed.
    """
    other_columns = struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    )
    content_hash = xxhash64("text", other_columns.cast("string"))
    return struct("doc_id", content_hash.alias("content"))


def _aggregate_weighted_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each source's size and weight, using decimal weights so sums are order-independent."""
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    return materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", greatest("weight", lit(0)).cast("decimal(28,12)"))
    )


def _with_target_word_counts(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate `target` words by weight, redistributing excess until no source exceeds its cap."""
    max_words = col("source_size") * settings.max_repeats
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words < weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (settings.share * total_words - (capped_words or 0))
            / float(uncapped_weight)
            if uncapped_weight
            else 0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _select_blocks(seats: DataFrame, seed: int) -> DataFrame:
    """Assign consecutive blocks to each source's seats from a seeded start, wrapping at the end.

    Documents are already in random order, so consecutive blocks are as random as scattered ones.
    This also keeps documents intact and repeats none until all have been sampled.
    """
    start = pmod(xxhash64(lit(seed), "origin"), "capacity")
    block = (start + col("seat")) % col("capacity")
    return seats.select(
        "origin",
        "shard",
        "place",
        block.alias("block"),
        (block < start).alias("wrapped"),
    )


def _split_into_blocks(
    documents: DataFrame, block_words: int, repeats: int
) -> DataFrame:
    """Return one row per document, repeat and block, with its `first_word` and `n_words`."""
    blocks = expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    block_start = col("block") * block_words - col("start")
    first_word = greatest(block_start, lit(0))
    end_word = least(block_start + block_words, "size")
    return (
        documents.filter("size > 0")
        .withColumn("repeat", explode(sequence(lit(0), lit(repeats - 1))))
        .withColumn("start", expr("repeat * source_size + offset"))
        .withColumn("block", explode(blocks))
        .select(
            *("row_key", "origin", "offset", "size", "repeat", "block"),
            first_word.alias("first_word"),
            (end_word - first_word).alias("n_words"),
        )
    )
