"""Tests that quality metrics are exact and that divergence separates prose from junk text."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from carryover.llm.quality import (
    fit_language_profiles,
    jensen_shannon_divergence,
    evaluate_quality,
    quality_report,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_prose,
    read_rows,
    generate_fuzz_texts,
    write_corpus,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_quality_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = text.split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            line in lines[:i]
            for i, line in enumerate(lines)
            if re.search(WORD_PATTERN, line)
        ),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_jensen_shannon_divergence_matches_known_values():
    assert jensen_shannon_divergence(np.array([0.5, 0.5]), np.array([0.5, 0.5])) == 0
    assert jensen_shannon_divergence(np.array([1.0, 0]), np.array([0, 1.0])) == 1
    assert jensen_shannon_divergence(
        np.array([1.0, 0]), np.array([0.5, 0.5])
    ) == pytest.approx(0.3112781)


def test_metrics_match_brute_force(spark, tmp_path):
    fragments = ["a ", "b ", "A\n", "\n", "\r\n", "#", "<é> ", "😀\t", " ", "c\v"]
    unique = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique[:49],
        unique,
        unique[:25] + ["x"] * 25,
        unique[:25] + ["x"] * 26,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(1, fragments, 300, 150),
        *map(" ".join, boundary_cases),
    ]
    report = collect_by_doc_id(
        quality_report(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    for text, row in zip(texts, report, strict=True):
        assert row[1:7] == reference_quality_metrics(text or ""), text
        assert not (row.base_failed and row.kept)
    assert [row.base_failed for row in report[-4:]] == [True, False, False, True]


def test_predictions_match_sample_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    results = quality_report(spark, sample_dir).filter("NOT base_failed").collect()
    confusion = Counter(
        (labels[row.doc_id], row.kept) for row in results if row.doc_id in labels
    )
    assert (
        confusion[1, True] >= 99 * confusion[1, False]
        and confusion[0, False] > 19 * confusion[0, True]
    )


def test_handles_unknown_languages_long_texts_duplicates_and_column_name_conflicts(
    spark,
):
    rng = random.Random(1)
    schema = "text string, lang string, quality int, n int"
    corpus = spark.createDataFrame(
        [(generate_prose(rng, 200), "en", 0, 0) for _ in range(50)], schema
    )
    short_text = generate_prose(rng, 60)
    long_text = generate_prose(rng, 200_000)
    prose_rows = [
        (short_text, "en"),
        (short_text, "en"),
        (short_text, "xx"),
        (short_text, None),
        (long_text, "en"),
    ]
    junk_rows = [
        (long_text.upper(), "en"),
        (" ".join(f"item{chr(0x3B1 + i)}" for i in range(90)), None),
    ]
    docs = spark.createDataFrame(
        [(*row, 0, 7) for row in prose_rows + junk_rows], schema
    )
    results = evaluate_quality(docs, fit_language_profiles(corpus)).collect()
    assert [(row.quality.kept, row.n) for row in results] == [(True, 7)] * 5 + [
        (False, 7)
    ] * 2


def test_minor_languages_are_scored_against_their_own_profiles(spark):
    rng = random.Random(2)
    transforms = {
        "en": str,
        "loud": str.upper,
        "mirrored": lambda text: text[::-1],
        None: str,
    }
    langs = ["en"] * 20 + ["loud", "mirrored", None] * 5
    rows = [
        (i, transforms[lang](generate_prose(rng, 200)), lang, 0)
        for i, lang in enumerate(langs)
    ]
    schema = "doc_id long, text string, lang string, quality int"
    profiles = fit_language_profiles(spark.createDataFrame(rows, schema))
    edge_case_rows = [
        (100, rows[0][1], "unseen", 0),
        (101, rows[0][1], "loud", 0),
        (102, None, "loud", 0),
    ]
    docs = spark.createDataFrame(rows + edge_case_rows, schema)
    results = collect_by_doc_id(evaluate_quality(docs, profiles, n_major=1))
    assert [row.quality.kept for row in results] == [True] * len(rows) + [
        True,
        False,
        False,
    ]
    for row, baseline_row in zip(
        results, collect_by_doc_id(evaluate_quality(docs, profiles)), strict=True
    ):
        assert row == baseline_row or row.lang in (None, "unseen")


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert quality_report(spark, write_corpus(tmp_path)).collect() == []
