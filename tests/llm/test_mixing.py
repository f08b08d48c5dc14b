"""Tests that source mixing meets its targets in whole blocks, regardless of input partitioning."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from carryover.llm.mixing import MixSettings, apportion_seats, mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    has_python_stage,
    write_corpus,
)
from tests.support import to_multiset

DOCS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_apportionment_matches_sainte_lague_with_ties_to_first_party(spark):
    parties = [
        ("a", 53.0, 900),
        ("b", 24.0, 900),
        ("c", 24.0, 900),
        ("d", 90.0, 3),
        ("e", 0.0, 9),
    ]
    seat_counts, expected = Counter(), []
    for rank in range(1, 701):
        eligible_parties = [
            party for party in parties if seat_counts[party[0]] < party[2]
        ]
        winner = max(
            eligible_parties,
            key=lambda party: party[1] / (2 * seat_counts[party[0]] + 1),
        )[0]
        expected.append((winner, seat_counts[winner], rank))
        seat_counts[winner] += 1
    df = spark.createDataFrame(parties, "origin string, votes double, capacity long")
    assert to_multiset(
        apportion_seats(df, 700).select("origin", "seat", "place")
    ) == to_multiset(expected)


def test_redistributes_excess_from_capped_sources_by_weight(spark, tmp_path):
    # Weights are a=5, b=2, c=1 and null=5 over 1,000 words. Source a hits its cap first, then null.
    sizes = {"a": [4, 6], "b": [300, 200, 40], "c": [150, 150], None: [100, 50]}
    rows = [
        ("w " * size, "en", source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    rows += [(None, "en", "a"), ("", None, "b")]
    data_dir = write_corpus(
        tmp_path, documents=[(i, *row) for i, row in enumerate(rows)]
    )
    mixed_df = mix_sources(spark, data_dir)
    assert not has_python_stage(mixed_df)
    result = mixed_df.collect()
    sampled_words = Counter()
    for row in result:
        sampled_words[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row.size and row.source_size == sum(
            sizes[row.source]
        )
    targets = {"a": 30, None: 450, "b": 520 * 2 / 3, "c": 520 / 3}
    assert len(result) == len(rows)
    assert {row.source: row.target for row in result} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=1)


def test_shards_match_weights_and_mix_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (i, "abb"[i % 3], generate_prose(rng, rng.randint(1, 300))) for i in range(300)
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], WEIGHTS_SCHEMA)
    settings = MixSettings(block_words=16, blocks_per_shard=100)
    mix = plan_mix(docs, weights, settings)
    quotas = mix.quotas().collect()
    last_shard = max(row.shard for row in quotas)
    assert {(row.source, row.blocks) for row in quotas if row.shard < last_shard} == {
        ("a", 75),
        ("b", 25),
    }

    allocations = mix.taken().collect()
    assert to_multiset(allocations) == to_multiset(
        plan_mix(docs.repartition(7), weights, settings).taken()
    )
    mixed_rows = mix.texts(docs).collect()
    word_counts = Counter()
    for row in mixed_rows:
        assert row.text in rows[row.doc_id][2]
        word_counts[row.doc_id] += len(row.text.split())
    assert word_counts == Counter({row.doc_id: row.taken for row in allocations})
    assert sum(row.text != rows[row.doc_id][2] for row in mixed_rows) <= 6


def test_handles_edge_case_texts_duplicates_and_column_name_conflicts(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, "same row", "same row", "same id"]
    rows = [(None, None, text, "x", "y", {"k": 1}) for text in texts]
    rows.append((1, "unweighted", "gives nothing", "x", "y", {}))
    docs = spark.createDataFrame(
        rows, f"{DOCS_SCHEMA}, size string, row_key string, row map<string,int>"
    )
    mix = plan_mix(
        docs, spark.createDataFrame([(None, 1.0)], WEIGHTS_SCHEMA), MixSettings(9, 2, 2)
    )
    assert to_multiset(mix.taken().select("size", "taken")) == to_multiset(
        [(2, 0), *((n := len((text or "").encode().split()), 2 * n) for text in texts)]
    )
    mixed_df = mix.texts(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(row.text for row in mixed_df.collect()) == Counter(2 * texts[3:])


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert mix_sources(spark, write_corpus(tmp_path)).collect() == []
