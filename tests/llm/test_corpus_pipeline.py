"""End-to-end tests for the corpus pipeline. The toxic text and the secret are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from carryover.llm.sentence_pieces import default_model_path
from carryover.llm.tables import read_table
from carryover.runtime.scratch import materialize
from tests.llm.support import generate_prose, write_corpus


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    texts = [generate_prose(rng, 200) for _ in range(60)]
    texts[0] += " you imbecille"
    texts[2] = f"{texts[1]} again"
    texts[3] += " password=hunter2hunter2"
    texts[4], texts[5], texts[6] = None, "", generate_prose(rng, 6000)
    rows = [(i, text, None, ("a", "b", None)[i % 3]) for i, text in enumerate(texts)]
    data_dir = write_corpus(tmp_path, documents=[*rows, rows[7]])

    docs = read_table(spark, data_dir, "documents")
    results = {}
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        conflicting_df = docs.selectExpr(
            "*", "1 AS toxicity", "1 AS kept", "1 AS secrets", "1 AS size"
        )
        docs = materialize(stage(spark, conflicting_df, data_dir))
        results[name] = docs.collect()

    def count_ids(stage_name):
        return Counter(row.doc_id for row in results[stage_name])

    assert count_ids("toxicity") == Counter([*range(1, 60), 7])
    assert (
        count_ids("near_dedup")
        == count_ids("secrets")
        == count_ids("toxicity") - Counter([2, 7])
    )
    redacted = {
        row.doc_id: row.text
        for row in results["secrets"]
        if row.text != texts[row.doc_id]
    }
    assert redacted == {3: texts[3].replace("password=hunter2hunter2", "[ASSIGN]")}

    word_counts = Counter()
    for row in results["mixing"]:
        word_counts[row.source] += len(row.text.split())
        assert row.n_chars == len(row.text)
    shares = {source: 8 * n / word_counts.total() for source, n in word_counts.items()}
    assert shares == pytest.approx({"a": 5, "b": 2, None: 1}, abs=0.01)

    decode = SentencePieceProcessor(model_file=default_model_path()).decode
    decoded = Counter(decode(row.token_ids) for row in results["sentencepiece"])
    assert decoded == Counter(row.text for row in results["mixing"])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
