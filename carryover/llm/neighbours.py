"""Approximate nearest neighbour search by Euclidean distance, over balanced posting lists.

Centroids are fitted on a bounded sample, and each vector is assigned to the posting list of its
nearest centroid; vectors near a boundary are replicated to several lists. A query traverses the
centroid graph and scans the lists within a ratio of the distance to its nearest centroid. The ratio
is calibrated as the smallest at which sampled queries reach the target recall against brute force.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from carryover.llm.centroid_graph import CentroidGraph, squared_distances
from carryover.llm.tables import bounded_sample, read_table
from carryover.llm.tasks import as_matrix, map_groups
from carryover.runtime.scratch import materialize

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MIN_LISTS = 4
_TILE_VECTORS, _TILE_QUERIES = 4096, 512
_MAX_BUFFERED_RESULTS = 500_000

SearchResults = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for building a vector index.

    Centroids are fitted on a sample of at most `sample_values` scalar values, with at least
    `sample_per_list` vectors per centroid, which also bounds the size of the graph sent to tasks.
    Lists that exceed `list_size` because of this limit or replication are searched in several tiles.
    """

    list_size: int = 256
    replicas: int = 4
    replica_ratio: float = 1.1
    recall: float = 0.98
    n_probes: int = 200
    sample_values: int = 4_000_000
    sample_per_list: int = 8
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """Posting lists (`list`, `id`, `vector`) with the graph and parameters for top-`k` search."""

    graph: CentroidGraph
    postings: DataFrame
    ratio: float
    k: int

    def search(self, queries: DataFrame) -> DataFrame:
        """Return approximate neighbours of each query (`vec_id`, `embedding`), excluding itself."""
        graph, ratio = self.graph, self.ratio

        def select_lists(vectors: np.ndarray) -> tuple[np.ndarray, ...]:
            return np.nonzero(np.isfinite(graph.search(vectors, _MIN_LISTS, ratio)))

        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("vector") == graph.centroids.shape[1]
        )
        routed_queries = materialize(
            _assign_to_lists(valid_queries, select_lists, graph.vectors_at_once)
        )
        tiles = _build_search_tiles(self.postings, routed_queries)
        search = partial(_search_tiles, self.k)
        return _rank_top_k(
            map_groups(tiles, ["list", "part", "query_part"], search, _RESULT_SCHEMA),
            self.k,
        )


def build_index(
    vectors: DataFrame, k: int = 10, settings: IndexSettings = IndexSettings()
) -> VectorIndex | None:
    """Index the valid rows of `vectors` (`vec_id`, `embedding`); return None if there are none."""
    candidates, dimension, n_vectors = _select_candidates(vectors, k)
    if not n_vectors:
        return None
    sample_size = max(1, settings.sample_values // dimension)
    sample = _collect_vectors(
        bounded_sample(candidates, col("id"), sample_size, settings.seed)
    )[1]
    n_lists = min(
        n_vectors / settings.list_size, len(sample) / settings.sample_per_list
    )
    graph = CentroidGraph.fit(sample, math.ceil(n_lists), settings.seed)
    assign = partial(
        graph.assign, ratio=settings.replica_ratio, replicas=settings.replicas
    )
    postings = materialize(_assign_to_lists(candidates, assign, graph.vectors_at_once))
    return VectorIndex(
        graph,
        postings,
        _calibrate_distance_ratio(graph, candidates, postings, k, settings),
        k,
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, `rank`, `vec_id` and the exact `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its
    own id. Ties are broken by the smaller id, and duplicate rows count once. Rows are dropped if
    the id is null, or if the vector is null, all zeros, contains a null or non-finite value, or
    does not have the most common dimension. If no rows remain, the result is empty.
    """
    index = build_index(vectors, k, settings)
    if index is None:
        return _rank_top_k(vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA), k)
    return index.search(queries)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(x: Column) -> Column:
        return coalesce(F.abs(x) < math.inf, lit(False))

    non_null_df = vectors.selectExpr(
        "bigint(vec_id) AS id", "embedding AS vector"
    ).dropna()
    return non_null_df.filter(
        forall("vector", is_finite) & exists("vector", lambda x: x != 0)
    )


def _select_candidates(vectors: DataFrame, k: int) -> tuple[DataFrame, int, int]:
    """Return the rows that a search can match, along with their dimension and row count.

    Among identical vectors, only the `k + 1` smallest ids can appear in a query's top `k`.
    """
    duplicate_window = Window.partitionBy("vector").orderBy("id")
    ranked = (
        _filter_valid_vectors(vectors)
        .distinct()
        .withColumn("copy", row_number().over(duplicate_window))
    )
    candidates = materialize(ranked.filter(col("copy") <= k + 1).drop("copy"))
    dimension_counts = candidates.groupBy(F.size("vector").alias("length")).count()
    dimension, n_vectors = dimension_counts.orderBy(
        desc("count"), "length"
    ).first() or (0, 0)
    return candidates.filter(F.size("vector") == dimension), dimension, n_vectors


def _assign_to_lists(
    vectors: DataFrame, select_lists: Callable, batch_size: int
) -> DataFrame:
    """Emit one copy of each row per `list` that `select_lists` returns for its vector."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, batch_size):
            row_indices, list_ids = select_lists(_batch_to_numpy(batch)[1])
            yield batch.take(row_indices).append_column(
                "list", pa.array(list_ids, pa.int32())
            )

    return vectors.mapInArrow(
        assign_batches, vectors.withColumn("list", lit(None).cast("int")).schema
    )


def _calibrate_distance_ratio(
    graph: CentroidGraph,
    candidates: DataFrame,
    postings: DataFrame,
    k: int,
    settings: IndexSettings,
) -> float:
    """Return the smallest distance ratio at which sampled probe queries reach the target recall."""
    probes = _collect_vectors(
        bounded_sample(candidates, col("id"), settings.n_probes, settings.seed + 1)
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = _slice_batches(batches, _TILE_VECTORS)
        return _merge_top_k(
            (_search_top_k(probes, _batch_to_numpy(block), k) for block in blocks), k
        )

    ground_truth = _rank_top_k(
        candidates.mapInArrow(brute_force_search, _RESULT_SCHEMA), k
    )
    neighbour_lists = (
        postings.join(broadcast(ground_truth), postings.id == ground_truth.vec_id)
        .groupBy("query_id", "vec_id")
        .agg(collect_set("list").alias("lists"))
    )
    distances = np.sqrt(squared_distances(probes[1], graph.centroids))
    nearest_distances = np.sort(distances, axis=1)[:, :_MIN_LISTS]
    ratios = distances / np.maximum(nearest_distances[:, :1], np.finfo(np.float32).tiny)
    ratios_by_query = dict(
        zip(
            probes[0].tolist(),
            np.where(distances <= nearest_distances[:, -1:], 1.0, ratios),
        )
    )
    required_ratios = [
        ratios_by_query[row.query_id][row.lists].min()
        for row in neighbour_lists.collect()
    ]
    return float(np.quantile([1.0, *required_ratios], settings.recall, method="higher"))


def _build_search_tiles(postings: DataFrame, routed_queries: DataFrame) -> DataFrame:
    """Hash each list's vectors and queries into bounded buckets, and pair all buckets of the two."""
    combined_df = postings.withColumn("is_query", lit(False)).unionByName(
        routed_queries.withColumn("is_query", lit(True))
    )
    is_query = col("is_query")
    bucket_counts = combined_df.groupBy("list").agg(
        ceil(count_if(~is_query) / _TILE_VECTORS).alias("parts"),
        ceil(count_if(is_query) / _TILE_QUERIES).alias("query_parts"),
    )
    bucket = pmod(
        xxhash64("id"), when(is_query, col("query_parts")).otherwise(col("parts"))
    )
    n_replicas = when(is_query, col("parts")).otherwise(col("query_parts"))
    return (
        # Safe to broadcast: there is one row per centroid, and the settings bound their number.
        combined_df.join(
            broadcast(bucket_counts.filter("parts > 0 AND query_parts > 0")), "list"
        )
        .withColumn("other", explode(sequence(lit(0), n_replicas - 1)))
        .select(
            *combined_df.columns,
            when(is_query, col("other")).otherwise(bucket).alias("part"),
            when(is_query, bucket).otherwise(col("other")).alias("query_part"),
        )
    )


def _search_tiles(k: int, tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def search_tile(tile: pa.RecordBatch) -> SearchResults:
        is_query = tile["is_query"]
        return _search_top_k(
            _batch_to_numpy(tile.filter(is_query)),
            _batch_to_numpy(tile.filter(pc.invert(is_query))),
            k,
        )

    return _merge_top_k(map(search_tile, tiles), k)


def _search_top_k(
    queries: tuple[np.ndarray, ...], candidates: tuple[np.ndarray, ...], k: int
) -> SearchResults:
    """Shortlist by matrix product, allowing for rounding error, then compute exact distances."""
    (query_ids, query_vectors), (ids, vectors) = queries, candidates
    if not len(query_ids) or not len(ids):
        return query_ids[:0], ids[:0], np.empty(0)
    is_not_self = query_ids[:, None] != ids
    approx_squared = np.where(
        is_not_self, squared_distances(query_vectors, vectors), np.inf
    )
    kth = min(k, len(ids)) - 1
    threshold = np.partition(approx_squared, kth)[:, [kth]]
    tolerance = 1e-10 * (
        threshold + (query_vectors * query_vectors).sum(axis=1, keepdims=True)
    )
    rows, columns = np.nonzero(is_not_self & (approx_squared <= threshold + tolerance))
    exact_squared = np.zeros(len(rows))
    for axis in range(query_vectors.shape[1]):
        exact_squared += (query_vectors[rows, axis] - vectors[columns, axis]) ** 2
    return query_ids[rows], ids[columns], np.sqrt(exact_squared)


def _merge_top_k(results: Iterable[SearchResults], k: int) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's results to the top `k` per query to reduce shuffle volume."""

    def select_top_k(buffer: list[SearchResults]) -> pa.RecordBatch:
        query_ids, ids, scores = map(np.concatenate, zip(*buffer))
        order = np.lexsort((ids, scores, query_ids))
        is_duplicate = (np.diff(query_ids[order]) == 0) & (np.diff(ids[order]) == 0)
        order = np.delete(order, 1 + np.flatnonzero(is_duplicate))
        top = order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < k
        ]
        return pa.record_batch(
            {"query_id": query_ids[top], "vec_id": ids[top], "score": scores[top]}
        )

    buffer, n_buffered = [], 0
    for result in results:
        buffer.append(result)
        n_buffered += len(result[0])
        if n_buffered > _MAX_BUFFERED_RESULTS:
            yield select_top_k(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield select_top_k(buffer)


def _rank_top_k(results: DataFrame, k: int) -> DataFrame:
    """Return the top `k` per query, deduplicating replicas found by several tasks (equal scores)."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _slice_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, size)
        for batch in batches
        for offset in range(0, len(batch), size)
    )


def _collect_vectors(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return _batch_to_numpy(df.toArrow().combine_chunks().to_batches()[0])


def _batch_to_numpy(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors = as_matrix(batch["vector"]) if len(batch) else np.empty((0, 0))
    return batch["id"].to_numpy(), vectors.astype(np.float64)
