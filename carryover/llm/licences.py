"""Detect licence notices using a positional inverted index of rare words.

For each key phrase of each template, the index stores the words with the highest inverse document
frequency (IDF) in the corpus, along with their offsets in the template. Each indexed word in a
text yields candidate start positions for templates. When enough postings agree on a position, the
key phrases are verified in a window around it. A notice that contains its key phrases is never
missed, because the postings of a single phrase always agree. The scan uses only column
expressions and does not shuffle any text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    contains,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from carryover.llm.expressions import extract_all_matches, nested_literal, bind_once
from carryover.llm.tables import read_table

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RARE_WORDS_PER_PHRASE = 2
# Number of inserted or deleted words tolerated in a notice, relative to its template.
_POSITION_TOLERANCE = 12
_NAME_CONFIDENCE = 0.5


@dataclass(frozen=True)
class LicenceTemplate:
    """The text of a licence notice, with its required key phrases in braces.

    A template without braces is name-only. It must match exactly and counts as weaker evidence.
    """

    label: str
    wording: str

    @property
    def is_name(self) -> bool:
        """Whether the template contains only a licence name."""
        return "{" not in self.wording

    @property
    def words(self) -> list[str]:
        """The tokenized template text."""
        return _tokenize_text(self.wording)

    @property
    def phrases(self) -> list[range]:
        """The range of word offsets covered by each key phrase."""
        spans = [m.span() for m in re.finditer(r"\{.*?\}", self.wording)] or [(0, None)]
        return [
            range(*(len(_tokenize_text(self.wording[:pos])) for pos in span))
            for span in spans
        ]


# Common licence names and their standard notices.
TEMPLATES = (
    LicenceTemplate("gpl", "GNU General Public License"),
    LicenceTemplate("apache", "Apache License"),
    LicenceTemplate("cc-by", "CC BY"),
    LicenceTemplate("mit", "MIT License"),
    LicenceTemplate(
        "apache-2.0",
        'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    *(
        LicenceTemplate(f"gpl-{version}.0", wording.replace("#", str(version)))
        for version in (2, 3)
        for wording in (
            "licensed under the {GNU General Public License, version #}",
            "you can redistribute it and/or modify it under the terms of the {GNU General Public "
            "License} as published by the Free Software Foundation, either {version #} of the "
            "License",
        )
    ),
    LicenceTemplate(
        "lgpl", "under the terms of the {GNU Lesser General Public License}"
    ),
    LicenceTemplate(
        "agpl", "under the terms of the {GNU Affero General Public License}"
    ),
    LicenceTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to {deal in the Software '
        "without restriction}",
    ),
    LicenceTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are "
        "permitted} provided that the following conditions are met",
    ),
    LicenceTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with "
        "or without fee is hereby granted}",
    ),
    LicenceTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    LicenceTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenceTemplate("cc0-1.0", "{CC0 1.0} Universal Public Domain Dedication"),
    LicenceTemplate("cc-by-nc", "licensed under {CC BY-NC}"),
    LicenceTemplate(
        "cc-by-nc",
        "licensed under a {Creative Commons Attribution-NonCommercial} License",
    ),
    LicenceTemplate("cc-by-nd", "licensed under {CC BY-ND}"),
    LicenceTemplate("cc-by-sa", "licensed under {CC BY-SA}"),
    LicenceTemplate(
        "cc-by-sa", "licensed under a {Creative Commons Attribution-ShareAlike} License"
    ),
)

_POSTINGS_SCHEMA = "map<string,array<struct<template:int,offset:int>>>"
_INDEX_ENTRIES_SCHEMA = (
    "array<struct<label:string,is_name:boolean,length:int,slack:int,needed:int,"
    "rare:array<struct<word:string,offset:int>>,phrases:array<string>,"
    "weights:array<struct<word:string,weight:double>>>>"
)


def compute_licence_word_idf(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    text_col: str = "text",
) -> dict[str, float]:
    """Compute the inverse document frequency of each template word across `docs`."""
    vocabulary = sorted({word for template in templates for word in template.words})
    vocab_words = F.filter(
        _tokenize_column(text_col), lambda word: word.isin(vocabulary)
    )
    # Add an empty-string sentinel to every document so the same aggregation counts the documents.
    terms = array_append(array_distinct(vocab_words), "")
    counts = dict(
        docs.select(explode(terms).alias("word")).groupBy("word").count().collect()
    )
    n_docs = counts.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    idf: Mapping[str, float] | None = None,
    text_col: str = "text",
    output_col: str = "licences",
) -> DataFrame:
    """Add a struct column with each text's total `n_words` and its `notices`, sorted by position.

    Each notice has a `label`, `is_name`, a zero-based start position (`word`) and a `score`. The
    score is the fraction of the template's total IDF that matched, halved for name-only templates.
    Pass `idf` from a previous run to skip one pass over the texts. When words tie on IDF, the
    earliest one is indexed.

    Null and empty texts have no words or notices. Rows are scanned independently, so duplicates
    are preserved. Other columns pass through, but an existing `output_col` is overwritten.
    """
    idf = idf or compute_licence_word_idf(docs, templates, text_col)
    entries = [_build_index_entry(template, idf) for template in templates]
    postings = defaultdict(list)
    for template_id, entry in enumerate(entries):
        for rare in entry["rare"]:
            postings[rare["word"]].append(
                {"template": template_id, "offset": rare["offset"]}
            )

    def scan_words(words: Column) -> Column:
        def verify_candidate(candidate: Column) -> Column:
            template = nested_literal(entries, _INDEX_ENTRIES_SCHEMA)[
                pmod(candidate, len(entries)).cast("int")
            ]
            start = floor(candidate / len(entries)).cast("int")
            return bind_once(
                template, lambda entry: _verify_notice(words, start, entry)
            )

        notices = transform(
            _find_candidate_positions(words, postings, len(entries)), verify_candidate
        )
        verified = F.filter(notices, lambda notice: notice.isNotNull())
        return struct(
            size(words).cast("bigint").alias("n_words"), verified.alias("notices")
        )

    return docs.withColumn(
        output_col, bind_once(_tokenize_column(text_col), scan_words)
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence name positions and its labels from names and full notices."""
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    notices = col("licences.notices")
    name_matches = F.filter(notices, lambda notice: notice.is_name)

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches.label)), ",")

    return scanned.select(
        "doc_id",
        "licences.n_words",
        size(name_matches).cast("bigint").alias("n_base"),
        array_min(name_matches.word).alias("first_word"),
        array_max(name_matches.word).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices.score), lit(0.0)).alias("score"),
    )


def _tokenize_column(text_col: str) -> Column:
    return extract_all_matches(
        translate(text_col, ascii_uppercase, ascii_lowercase), _WORD_PATTERN
    )


def _tokenize_text(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _build_index_entry(template: LicenceTemplate, idf: Mapping[str, float]) -> dict:
    words, phrases = template.words, template.phrases
    rare_offsets = [
        sorted(span, key=lambda i: -idf[words[i]])[:_RARE_WORDS_PER_PHRASE]
        for span in phrases
    ]
    vocabulary = sorted(set(words))
    scale = (_NAME_CONFIDENCE if template.is_name else 1) / sum(
        idf[word] for word in vocabulary
    )
    return {
        "label": template.label,
        "is_name": template.is_name,
        "length": len(words),
        "slack": 0 if template.is_name else _POSITION_TOLERANCE,
        "needed": min(map(len, rare_offsets)),
        "rare": [
            {"word": words[i], "offset": i} for offsets in rare_offsets for i in offsets
        ],
        "phrases": [
            " ".join(["", *words[span.start : span.stop], ""]) for span in phrases
        ],
        "weights": [{"word": word, "weight": idf[word] * scale} for word in vocabulary],
    }


def _find_candidate_positions(
    words: Column, postings: Mapping[str, list], n_templates: int
) -> Column:
    """Return candidate template start positions, encoded as `start * n_templates + template`.

    Candidates are encoded as integers because `array_distinct` deduplicates those by hashing,
    whereas it compares structs pairwise.
    """

    def lookup_candidates(pos: Column) -> Column:
        return transform(
            nested_literal(postings, _POSTINGS_SCHEMA)[words[pos]],
            lambda posting: (pos - posting.offset).cast("bigint") * n_templates
            + posting.template,
        )

    positions = sequence(lit(0), size(words))
    rare_positions = F.filter(
        positions, lambda pos: get(words, pos).isin(list(postings))
    )
    return sort_array(
        array_distinct(flatten(transform(rare_positions, lookup_candidates)))
    )


def _verify_notice(words: Column, start: Column, entry: Column) -> Column:
    """Return the notice at `start`, or null if the candidate fails verification.

    Enough postings must agree on the position, and every key phrase must occur in its window.
    """
    matched_postings = F.filter(
        entry.rare, lambda rare: get(words, start + rare.offset) == rare.word
    )
    window_start = greatest(start - entry.slack, lit(0))
    window_words = F.slice(
        words, window_start + 1, start + entry.length + entry.slack - window_start
    )

    def build_notice(window: Column) -> Column:
        padded_text = concat(lit(" "), array_join(window, " "), lit(" "))
        matched_terms = F.filter(
            entry.weights, lambda term: array_contains(window, term.word)
        )
        score = aggregate(matched_terms, lit(0.0), lambda acc, term: acc + term.weight)
        return when(
            forall(entry.phrases, lambda phrase: contains(padded_text, phrase)),
            struct(
                entry.label.alias("label"),
                entry.is_name.alias("is_name"),
                greatest(start, lit(0)).cast("bigint").alias("word"),
                F.round(score, 6).alias("score"),
            ),
        )

    return when(
        size(matched_postings) >= entry.needed, bind_once(window_words, build_notice)
    )
