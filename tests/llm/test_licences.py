"""Tests that the index finds all licence names and matches notices only with their key phrases."""

from __future__ import annotations

import re

from carryover.llm.licences import (
    LicenceTemplate,
    licence_report,
    compute_licence_word_idf,
    scan_licences,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    has_python_stage,
    generate_fuzz_texts,
    write_corpus,
)
from tests.support import get_query_plan

LICENCE_NAMES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}


def reference_licence_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for label, name in LICENCE_NAMES.items()
        for pos in range(len(words))
        if words[pos : pos + len(name.split())] == name.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def test_matches_licence_names_as_consecutive_words(spark, tmp_path):
    fragments = [
        "GNU General ",
        "public ",
        "License",
        "license ",
        "Apache_",
        "MIT\n",
        "mİt ",
        "CC-",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(
            1, [*fragments, "by", " ", "é", ", ", "public license "], 1000
        ),
    ]
    report = licence_report(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    assert not has_python_stage(report) and "Exchange" not in get_query_plan(report)
    for text, row in zip(texts, collect_by_doc_id(report), strict=True):
        assert row[1:6] == reference_licence_scan(text), text
        assert row.labels == row.base_labels and row.score == 0.5 * bool(row.n_base)


def test_reworded_notices_match_only_with_key_phrases(spark, tmp_path):
    # Deliberately altered notices.
    prefix = "Redistribution and use in source and binary forms"
    texts = [
        f"# {prefix}, with or without\n# modification, are permitted provided that the following"
        " conditions are met:",
        f"{prefix}, changed in any way that you like or not at all, are permitted.",
        f"{prefix}, with or without modification, are not permitted.",
        "Licensed under the Apache License, Version 1.1",
        "Apache License, Version 2.0; images CC BY-NC",
    ]
    report = collect_by_doc_id(
        licence_report(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    expected_labels = ["bsd", "bsd", "", "apache", "apache,apache-2.0,cc-by,cc-by-nc"]
    assert [row.labels for row in report] == expected_labels
    assert 1 == report[0].score > report[1].score > report[2].score == 0


def test_rarer_words_have_higher_idf(spark):
    docs = spark.createDataFrame([("a b b",), ("a",), (None,)], "text string")
    idf = compute_licence_word_idf(docs, [LicenceTemplate("own", "a b c")])
    assert idf["a"] < idf["b"] < idf["c"]


def test_handles_long_texts_duplicates_and_column_name_conflicts(spark):
    long_text = "some words and the MIT License " * 30_000
    docs = spark.createDataFrame(
        [(long_text, 1, 2)] * 2, "text string, licences int, word int"
    )
    first, second = scan_licences(docs).drop("text").collect()
    assert first == second and first.word == 2 and first.licences.n_words == 180_000
    assert [notice.word for notice in first.licences.notices] == list(
        range(4, 180_000, 6)
    )
    assert scan_licences(docs.limit(0)).collect() == []
