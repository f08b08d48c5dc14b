"""Tests that known patterns and random strings are flagged, but not identifiers. All secrets are fake."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from carryover.llm.secret_scan import (
    find_secrets,
    build_training_samples,
    redact_secrets,
    secret_report,
    train_markov_models,
)
from carryover.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    digest,
    has_python_stage,
    generate_fuzz_texts,
    write_corpus,
)
from tests.support import get_query_plan

IDENTIFIERS = (
    "getElementsByClassName AbstractSingletonProxyFactoryBean maximum_retry_interval_seconds "
    "internationalization usr/share/documentation DEFAULT_CONNECTION_TIMEOUT XMLHttpRequestUpload "
    "state-of-the-art-results Donaudampfschifffahrt quarterly_report_2024 4111111111111111"
).split()


@pytest.fixture(scope="module")
def models(spark, sample_dir):
    return train_markov_models(
        build_training_samples(read_table(spark, sample_dir, "documents"))
    )


def find_known_secret_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_secret_spans_match_reference_regexes(spark, tmp_path):
    fragments = "Token= API_KEY apikey secret: toKen= = : ' \" AKIA ABCDEF 123456 abc 😀 x".split()
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(1, [*fragments, " ", "0123456789abcdef"], 2000),
    ]
    report_df = secret_report(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    assert not has_python_stage(report_df) and "Exchange" not in get_query_plan(
        report_df
    )
    rows = collect_by_doc_id(report_df)
    for text, row in zip(texts, rows, strict=True):
        expected = find_known_secret_spans(text)
        assert row.base_sha256 == digest(expected), text
        assert {"%s:%d:%d" % span for span in expected} <= set(row.spans.split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
    assert all(any(row[column] for row in rows) for column in range(1, 4))


def test_distinguishes_unseen_random_strings_from_identifiers(spark, models):
    rng = random.Random(1)
    random_keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(300)
    ]
    docs_df = spark.createDataFrame(
        [(f"é {token}.",) for token in random_keys + IDENTIFIERS], "text string"
    )
    detections = [row.secrets for row in find_secrets(docs_df, models).collect()]
    assert detections[:300].count([("random", 2, 26)]) >= 295
    assert not any(detections[300:])


def test_log_likelihood_ratio_follows_training_labels(spark):
    rows = [("abab" * 9, True), ("aabb" * 9, False), (None, True), ("zz", None)]
    samples_df = spark.createDataFrame(rows, "token string, is_random boolean")
    score = train_markov_models(samples_df).log_likelihood_ratio
    random_score, non_random_score = samples_df.select(
        score(lit("ababa")), score(lit("aaaa"))
    ).first()
    assert random_score > 0 > non_random_score


def test_redaction_handles_null_empty_long_and_duplicate_rows(spark, models):
    secret_text = f"é token = '{'0123456789abcdef' * 2}' ok "
    filler = "the" * 100_000
    texts = [
        None,
        "",
        secret_text,
        secret_text,
        f"{secret_text * 300}{filler} {secret_text}",
    ]
    docs_df = spark.createDataFrame(
        [(text, 1) for text in texts], "text string, secrets int"
    )
    redacted = "é [ASSIGN]' ok "
    expected = [None, "", redacted, redacted, f"{redacted * 300}{filler} {redacted}"]
    assert [row.text for row in redact_secrets(docs_df, models).collect()] == expected


def test_empty_table_returns_empty_report(spark, tmp_path):
    assert secret_report(spark, write_corpus(tmp_path)).collect() == []
