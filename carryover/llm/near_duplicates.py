"""Cluster near-duplicate documents using a multi-index Hamming join on b-bit MinHash signatures.

Each signature is split into chunks. By the pigeonhole principle, two signatures within the Hamming
radius have at least one chunk with no more than the allowed number of mismatches. Each chunk is
therefore indexed once per combination of masked symbols, so any two such signatures share a join
key. The join produces candidate clusters, within which links are verified by Jaccard similarity
on the documents' full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    sha2,
    struct,
    xxhash64,
)

from carryover.llm.linking import join_per_group, cluster_within_groups
from carryover.llm.tables import read_table
from carryover.llm.tasks import as_matrix, make_row_udf
from carryover.operators.bloom import prefilter_by_keys
from carryover.operators.components import connected_components
from carryover.operators.skew import find_hot_keys, skew_join
from carryover.runtime.scratch import materialize

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 2048
# For block sizing, a document's weight is 1, plus 1 for each multiple of this many shingles.
_SHINGLES_PER_WEIGHT = 2000


@dataclass(frozen=True)
class SignatureScheme:
    """The layout of a signature: `chunks` integers, each packing `symbols` values of `bits` bits.

    With the defaults, pairs with a Jaccard similarity of 0.75 fall within the radius 99.98% of the
    time. At 0.8, only one pair in a million is missed.
    """

    chunks: int = 24
    symbols: int = 5
    bits: int = 12
    chunk_errors: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.symbols * self.bits > 63 or self.chunk_errors >= self.symbols:
            raise ValueError(
                "a chunk must fit 63 bits and have more symbols than errors"
            )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, at which every pair is found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def masks(self) -> list[int]:
        """Bitmasks of the chunk bits that must match, one per combination of ignored symbols."""
        symbol_masks = [
            ((1 << self.bits) - 1) << (self.bits * i) for i in range(self.symbols)
        ]
        return [
            sum(subset)
            for subset in combinations(symbol_masks, self.symbols - self.chunk_errors)
        ]

    def pack(self, symbols: np.ndarray) -> np.ndarray:
        """Pack one signature's symbols into integer chunks."""
        return (
            symbols.reshape(self.chunks, -1) << self.bits * np.arange(self.symbols)
        ).sum(axis=1)

    def unpack(self, signatures: np.ndarray) -> np.ndarray:
        """Unpack signatures into a matrix of symbols, with one row per signature."""
        shifted = signatures[:, :, None] >> self.bits * np.arange(self.symbols)
        max_symbol = (1 << self.bits) - 1
        return (
            (shifted & max_symbol)
            .astype(np.min_scalar_type(max_symbol))
            .reshape(len(signatures), -1)
        )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    scheme: SignatureScheme = SignatureScheme(),
    block_size: int = 64,
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` for each row of `docs` (`doc_id`, `text`).

    A text's shingles are its distinct n-grams of `shingle_words` words, after ASCII lowercasing.
    A shorter text forms a single shingle. Two texts are linked if their Jaccard similarity is at
    least `min_percent` percent. Each component is identified by its smallest id, which is the
    document kept. Lowering `min_percent` requires a scheme with a larger radius. `block_size`
    limits the number of documents per task and does not affect the result.

    Rows with a null id, null text or no words are never linked and are always kept. Rows that
    share an id form a single vertex, but each gets its own output row. Other columns are ignored.
    Empty input produces an empty result.
    """
    docs = docs.select(col("doc_id").cast("bigint").alias("id"), "text")
    signature_udf = make_row_udf(
        partial(_make_signature_fn, shingle_words, scheme),
        "struct<n_shingles:bigint,digest:binary,signature:array<bigint>>",
    )
    signatures = materialize(
        docs.select("id", signature_udf("text").alias("of")).select("id", "of.*")
    )
    linkable = signatures.filter("n_shingles > 0 AND id IS NOT NULL")

    # Deduplicate identical shingle sets before the join, keeping the smallest id for each.
    representatives = materialize(
        linkable.groupBy("digest", "n_shingles", "signature").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    duplicate_digests = representatives.filter("copies > 1").select(
        "digest", col("id").alias("b")
    )
    exact_edges = skew_join(
        linkable.select("digest", col("id").alias("a")), duplicate_digests, ["digest"]
    )

    candidates = cluster_by_hamming_distance(
        representatives.select("id", "signature"), scheme, block_size
    )
    verified = cluster_within_groups(
        *_build_candidate_groups(candidates, representatives, docs),
        partial(_make_similarity_predicate, shingle_words, min_percent, scheme),
        block_size,
    )
    labels = connected_components(
        exact_edges.select("a", "b").union(verified.select("node", "label"))
    )

    min_ids = labels.groupBy("label").agg(F.min("node").alias("smallest"))
    components = join_per_group(labels, min_ids, "label").selectExpr(
        "node AS id", "smallest"
    )
    component_id = coalesce("smallest", "id")
    return skew_join(
        signatures.select("id", "n_shingles"), components, ["id"], "left"
    ).select(
        col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated to a single, deterministically chosen row.
    """
    components = find_near_duplicates(docs, **options).dropna(subset="doc_id")
    flagged_ids = materialize(
        components.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    join_condition = docs["doc_id"] == flagged_ids["doc_id"]
    unique_docs = docs.join(flagged_ids, join_condition, "anti")
    duplicate_ids = flagged_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unique_docs
    row = struct("*")
    deduplicated = (
        docs.join(duplicate_ids, join_condition, "semi")
        .groupBy("doc_id", sha2("text", 256))
        .agg(min_by(row, xxhash64(row.cast("string"))).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def cluster_by_hamming_distance(
    signatures: DataFrame, scheme: SignatureScheme, block_size: int = 64
) -> DataFrame:
    """Cluster `signatures` (`id`, `signature`) by linking all pairs within the scheme's radius.

    Returns one row per id with at least one match, with the id as `node` and its cluster `label`.
    """
    postings = (
        signatures.select("id", posexplode("signature").alias("place", "chunk"))
        .withColumn("mask", explode(lit(scheme.masks)))
        .select("id", xxhash64("place", "mask", expr("chunk & mask")).alias("key"))
    )
    members = materialize(_find_shared_buckets(postings)).withColumn("weight", lit(1))
    return cluster_within_groups(
        members, signatures, partial(_make_distance_predicate, scheme), block_size
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether the document is kept."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def _find_shared_buckets(postings: DataFrame) -> DataFrame:
    """Return the ids in buckets with multiple members, merging identical buckets into a `group`."""
    aggregates = {"group": bit_xor(xxhash64("id")), "group_weight": count("*")}
    hot_keys = find_hot_keys(postings, ["key"])

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy("key")
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def aggregate_with_join(df: DataFrame) -> DataFrame:
        buckets = df.groupBy("key").agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return skew_join(df, buckets, ["key"], hot=hot_keys)

    shared_buckets = hot_keys.split(
        postings, aggregate_with_window, aggregate_with_join
    ).filter("group_weight > 1")
    return shared_buckets.select("group", "group_weight", "id").distinct()


def _build_candidate_groups(
    candidates: DataFrame, representatives: DataFrame, docs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate clusters as weighted groups, and their members' signatures and texts.

    Non-candidate documents are prefiltered during the scan to avoid shuffling their text.
    """
    weight = expr(f"1 + n_shingles div {_SHINGLES_PER_WEIGHT}")
    members = materialize(
        candidates.selectExpr("node AS id", "label AS group")
        .join(representatives, "id")
        .select("id", "group", "signature", weight.alias("weight"))
    )
    group_weights = members.groupBy("group").agg(F.sum("weight").alias("group_weight"))
    texts = prefilter_by_keys(docs, members, ["id"], members.count()).distinct()
    groups = join_per_group(members.drop("signature"), group_weights, "group")
    return groups, materialize(members.select("id", "signature").join(texts, "id"))


def _hash_shingles(text: str | None, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles."""
    words = (text or "").encode().lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n = max(len(words) - width + 1, 1)
    hashes = word_hashes[:n]
    for offset in range(1, min(width, len(words))):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _GOLDEN_RATIO_64 + word_hashes[
            offset : offset + n
        ]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _make_signature_fn(
    width: int, scheme: SignatureScheme
) -> Callable[[str | None], tuple]:
    """Build a function that returns a text's shingle count, set digest and MinHash signature."""
    shape = (2, scheme.chunks * scheme.symbols, 1)
    multipliers, offsets = np.random.default_rng(scheme.seed).integers(
        1 << 32, size=shape, dtype="u4"
    )
    multipliers |= 1

    def compute_signature(text: str | None) -> tuple:
        shingles = _hash_shingles(text, width)
        if not shingles.size:
            return 0, None, None
        hashes32 = shingles.astype(np.uint32)
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
            permuted = multipliers * hashes32[start : start + _SHINGLES_PER_BATCH]
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        symbols = (min_hashes * _GOLDEN_RATIO_64 >> np.uint64(64 - scheme.bits)).astype(
            np.int64
        )
        return len(shingles), xxhash.xxh3_128_digest(shingles), scheme.pack(symbols)

    return compute_signature


def _make_distance_predicate(scheme: SignatureScheme, tile: pa.RecordBatch) -> Callable:
    symbols = scheme.unpack(as_matrix(tile["signature"]))
    return (
        lambda row, candidates: (symbols[candidates] != symbols[row]).sum(axis=1)
        <= scheme.radius
    )


def _make_similarity_predicate(
    width: int, percent: int, scheme: SignatureScheme, tile: pa.RecordBatch
) -> Callable:
    """Build a predicate that checks exact Jaccard similarity for pairs within the Hamming radius."""
    is_within_radius = _make_distance_predicate(scheme, tile)
    shingle_hashes = [_hash_shingles(text.as_py(), width) for text in tile["text"]]
    sizes = np.array([len(shingles) for shingles in shingle_hashes])
    unique_hashes, shingle_ids = np.unique(
        np.concatenate(shingle_hashes), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    row_mask = np.zeros(len(unique_hashes), bool)

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        linked = is_within_radius(row, candidates) & (sizes[candidates] > 0)
        if (neighbours := candidates[linked]).size:
            row_mask[shingle_sets[row]] = True
            matches = row_mask[np.concatenate([shingle_sets[i] for i in neighbours])]
            row_mask[shingle_sets[row]] = False
            n_shared = np.add.reduceat(
                matches,
                np.cumsum(sizes[neighbours]) - sizes[neighbours],
                dtype=np.int64,
            )
            linked[linked] = 100 * n_shared >= percent * (
                sizes[row] + sizes[neighbours] - n_shared
            )
        return linked

    return is_similar
