"""Tests for nearest-neighbour search: recall against brute force, exact scores, invalid vectors."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from carryover.llm import neighbours
from carryover.llm.centroid_graph import CentroidGraph, squared_distances
from carryover.llm.neighbours import (
    IndexSettings,
    embedding_neighbours,
    find_nearest_neighbours,
)
from tests.llm.support import read_rows, write_corpus
from tests.support import to_multiset


def generate_clustered_vectors(rng, n, dimension=16):
    centres = rng.standard_normal((40, dimension))
    return centres[rng.integers(40, size=n)] + 0.2 * rng.standard_normal((n, dimension))


def compute_recall(result_df, data_dir):
    rows = sorted(read_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    retrieved = result_df.orderBy("query_id", "rank").collect()
    n_correct = 0
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        top_k = [row for row in retrieved if row.query_id == query_id]
        assert [row.rank for row in top_k] == list(range(1, 11))
        assert top_k == sorted(top_k, key=lambda row: (row.score, row.vec_id))
        ids = [row.vec_id for row in top_k]
        assert [row.score for row in top_k] == pytest.approx(distances[ids], rel=1e-12)
        n_correct += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return n_correct / len(retrieved)


def test_recall_on_sample_data(spark, large_sample_dir):
    assert (
        compute_recall(embedding_neighbours(spark, large_sample_dir), large_sample_dir)
        >= 0.9
    )


def test_recall_with_duplicate_vectors_and_tiled_inverted_lists(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "_TILE_VECTORS", 100)
    monkeypatch.setattr(neighbours, "_TILE_QUERIES", 5)
    vectors = generate_clustered_vectors(np.random.default_rng(1), 9000)
    vectors[::3] = vectors[0]
    data_dir = write_corpus(tmp_path, embeddings=enumerate(vectors.tolist()))
    assert compute_recall(embedding_neighbours(spark, data_dir), data_dir) >= 0.95


def test_graph_finds_nearest_centroid_and_balances_inverted_lists():
    vectors = generate_clustered_vectors(np.random.default_rng(2), 4000)
    graph = CentroidGraph.fit(vectors, 200, seed=0)
    true_nearest = squared_distances(vectors, graph.centroids).argmin(axis=1)
    distances = graph.search(vectors, beam=8, ratio=1.2)
    assert np.mean(distances.argmin(axis=1) == true_nearest) > 0.97
    assert np.isfinite(distances).mean() < 0.1
    row_ids, list_ids = graph.assign(vectors, ratio=1.1, replicas=4)
    assert set(row_ids) == set(range(4000)) and 1 < max(Counter(row_ids).values()) <= 4
    assert max(Counter(list_ids).values()) < 4 * len(row_ids) / 200


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    valid = [
        (0, [1.0, 0.0]),
        (7, [1.0, 1.0]),
        (7, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (9, [4.0, 4.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [(*row, 1) for row in (*valid, *enumerate(invalid, 10), (None, [1.0, 0.0]))]
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, list int"
    )
    result_df = find_nearest_neighbours(
        vectors, vectors.filter("vec_id NOT IN (3, 9)"), 2, IndexSettings()
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 3, 1.0), (0, 2, 7, 1.0), (7, 1, 0, 1.0), (7, 2, 3, 2.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=len)
def test_no_candidates_returns_no_rows(spark, tmp_path, rows):
    assert (
        embedding_neighbours(spark, write_corpus(tmp_path, embeddings=rows)).collect()
        == []
    )
