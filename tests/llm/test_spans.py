"""Tests that spans are redacted at exact code point offsets in texts of any length."""

from __future__ import annotations

import random

from pyspark.sql.functions import col

from carryover.llm.spans import redact_spans

SPANS_SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"


def reference_redact(text, spans):
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def assert_redacted(spark, cases):
    redacted_df = spark.createDataFrame(cases, SPANS_SCHEMA).select(
        redact_spans(col("text"), col("spans"))
    )
    assert [row[0] for row in redacted_df.collect()] == [
        reference_redact(*case) for case in cases
    ]


def test_redacts_overlapping_spans_with_multibyte_characters_and_line_breaks(spark):
    rng, cases = random.Random(1), []
    for length in (1, 1023, 1024, 1025, 2048, 5000):
        text = "".join(rng.choices("aé漢😀\r\n\x85\x00", k=length))
        starts = rng.choices(range(length), k=30)
        random_spans = [
            (rng.choice("ab"), start, min(length, start + rng.randint(1, 99)))
            for start in starts
        ]
        for spans in (
            [],
            [("a", 0, length)],
            [("a", length - 1, length)],
            random_spans,
        ):
            cases.append((text, spans))
    assert_redacted(spark, cases)


def test_redacts_multi_megabyte_text_with_one_span_per_line(spark):
    line, n_lines = f"é {'x' * 57}\n", 50_000
    spans = [("hex", len(line) * i + 2, len(line) * i + 42) for i in range(n_lines)]
    assert_redacted(spark, [(line * n_lines, spans)])
