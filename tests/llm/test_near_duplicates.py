"""Tests that connected components match brute force, even when groups exceed the block size."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from carryover.llm.near_duplicates import (
    SignatureScheme,
    drop_near_duplicates,
    find_near_duplicates,
    cluster_by_hamming_distance,
    near_duplicate_components,
)
from carryover.runtime.settings import BROADCAST_ROWS, HOT_KEY_ROWS, overridden
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, read_rows
from tests.support import to_multiset

DOCS_SCHEMA = "doc_id long, text string"


def find_connected_components(nodes, has_edge):
    labels = {key: key for key in nodes}
    for a, b in combinations(nodes, 2):
        if labels[a] != labels[b] and has_edge(nodes[a], nodes[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels


def reference_near_duplicates(rows):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    def meets_jaccard_threshold(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= 75 * (len(a) + len(b) - overlap)

    shingles = {doc_id: build_shingles(text) for doc_id, text in rows}
    labels = find_connected_components(shingles, meets_jaccard_threshold)
    return to_multiset(
        (i, len(shingles[i]), labels[i], labels[i] == i) for i in shingles
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert to_multiset(
        near_duplicate_components(spark, sample_dir)
    ) == reference_near_duplicates(rows)


def test_large_clusters_near_similarity_threshold_match_brute_force(spark):
    rng = random.Random(3)
    variants = [generate_prose(rng, 90).split()]
    for i in range(150):
        edited = list(rng.choice(variants))
        for _ in range(rng.randint(1, 3)):
            edited[rng.randrange(90)] = f"edit{i}"
        variants.append(edited)
    texts = [" ".join(words) for words in variants] + [
        "Five words are JUST enough"
    ] * 80
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "five\twords are  just enough\n",
        "É",
        "é",
        "a b",
        "A B",
    ]
    # The pair with 3 and 4 shingles is exactly at the Jaccard threshold; 5 and 7 falls below it.
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8 9 0 x",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with overridden(spark, {HOT_KEY_ROWS: 20, BROADCAST_ROWS: 5}):
        result_df = find_near_duplicates(
            spark.createDataFrame(rows, DOCS_SCHEMA), block_size=16
        )
        assert to_multiset(result_df) == reference_near_duplicates(rows)


@pytest.mark.parametrize(
    "scheme", [SignatureScheme(3, 6, 1, 1), SignatureScheme(2, 7, 2, 2)], ids=str
)
def test_clusters_all_pairs_within_hamming_radius(spark, scheme):
    rng = np.random.default_rng(1)
    length = scheme.chunks * scheme.symbols
    signatures = list(rng.integers(1 << scheme.bits, size=(12, length)))
    for index, original in enumerate(list(signatures)):
        signatures.append(
            original ^ (rng.permutation(length) < scheme.radius + index % 2)
        )
    expected = find_connected_components(
        dict(enumerate(signatures)), lambda a, b: sum(a != b) <= scheme.radius
    )
    rows = [
        (i, scheme.pack(signature).tolist()) for i, signature in enumerate(signatures)
    ]
    df = spark.createDataFrame(rows, "id long, signature array<long>")
    labels = {i: i for i in expected} | dict(
        cluster_by_hamming_distance(df, scheme, 2).collect()
    )
    assert find_connected_components(labels, lambda a, b: a == b) == expected
    assert 1 < len(set(expected.values())) < len(expected)


def test_handles_nulls_long_texts_duplicates_and_column_name_conflicts(spark):
    long_text = generate_prose(random.Random(4), 150_000)
    retained = [
        (1, long_text),
        (3, "twice"),
        (3, "other"),
        *[(None, "twice")] * 2,
        (5, None),
        (6, None),
    ]
    dropped = [
        (2, f"{long_text} more"),
        (3, "twice"),
        (4, "TWICE"),
        (4, "TWICE"),
        (6, None),
    ]
    rows = [(*row, "k", "i") for row in retained + dropped]
    docs = spark.createDataFrame(rows, f"{DOCS_SCHEMA}, kept string, id string")
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(rows[: len(retained)])


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicates(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
