"""Score text quality by its distance from typical prose in the same language.

Each text is described by two histograms: character classes and the language's most frequent words.
Both are compared with the language's reference profile by Jensen-Shannon distance. Short texts have
noisy histograms, so the thresholds allow for sampling error. Texts that are below a minimum length
or mostly repetitive are always rejected.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    isnotnull,
    median,
    row_number,
    sort_array,
    struct,
)

from carryover.llm.tables import read_table
from carryover.llm.tasks import make_row_udf
from carryover.operators.skew import skew_join
from carryover.runtime.scratch import materialize

_LETTER, _CAPITAL, _DIGIT, _SPACE, _STOP, _PUNCTUATION, _SYMBOL = _CLASSES = range(7)
_CHAR_CLASS_BY_CATEGORY = {
    "L": _LETTER,
    "M": _LETTER,
    "N": _DIGIT,
    "Z": _SPACE,
    "P": _PUNCTUATION,
}
_SYMBOLS = "#*$%&|<>"
_SENTENCE_PUNCTUATION = ".,;:。，、"

_MAX_BUFFERED_WORDS = 1_000_000

_QUALITY_SCHEMA = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean,"
    "char_distance:double,word_distance:double>"
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over character classes and common `words` plus an "other" bin."""

    class_shares: np.ndarray
    words: Sequence[bytes]
    word_shares: np.ndarray

    @classmethod
    def of(cls, reference: Mapping[str, list]) -> LanguageProfile:
        """Parse a `reference` from `fit_language_profiles`, whose first word count is the total."""
        total, *common_counts = reference["uses"]
        words = [bytes(word) for word in reference["words"][1:]]
        return cls(
            _normalise_counts(reference["classes"]),
            words,
            _normalise_counts([*common_counts, total - sum(common_counts)]),
        )


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to be kept. Distances range from 0 (equal histograms) to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.27
    max_word_distance: float = 0.27


def fit_language_profiles(docs: DataFrame, n_common_words: int = 24) -> DataFrame:
    """Return one row per `lang` with its `n_texts` and a `reference` fitted on all its texts.

    A null `lang` is treated as its own language. Languages with only null or empty texts are
    omitted. Character class proportions are medians across texts, which makes them robust to
    outliers. Ties in word frequency are broken by byte order.
    """
    docs = docs.select("lang", "text")
    # Wrap the join key in a struct to make the join null-safe.
    language_key = struct("lang").alias("language")
    class_distribution = partial(_char_class_distribution, _build_char_class_table())
    medians = array(*(median(F.round(col("x")[i], 3)) for i in _CLASSES))
    class_stats = (
        docs.select(
            language_key,
            make_row_udf(lambda: class_distribution, "array<double>")("text").alias(
                "x"
            ),
        )
        .dropna(subset="x")
        .groupBy("language")
        .agg(medians.alias("classes"), F.count("*").alias("n_texts"))
    )

    # The empty word is a sentinel holding the total word count, so it ranks first.
    frequency_window = Window.partitionBy("lang").orderBy(desc("n"), "word")
    top_words = (
        docs.mapInArrow(_count_words, "lang string, word binary, n bigint")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= n_common_words + 1)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word", "n"))).alias("ranked"))
        .select(
            language_key,
            col("ranked.word").alias("words"),
            col("ranked.n").alias("uses"),
        )
    )
    reference = struct("classes", "words", "uses").alias("reference")
    profiles = class_stats.join(top_words, "language")
    return materialize(profiles.select("language.lang", "n_texts", reference))


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    output_col: str = "quality",
    n_major: int = 1000,
) -> DataFrame:
    """Add a struct column with each full text's counts, its two distances and a `kept` flag.

    The counts are `n_words`, `word_chars` (characters in words), `n_symbols`, `n_dup_lines`
    (duplicates of an earlier line) and `n_repeat_words` (words in trigrams that occur more than
    once). `base_failed` is true if the text is too short or too repetitive.

    Each text is compared with the reference profile for its `lang`. Profiles of the `n_major`
    largest languages are sent to every task; the rest are joined to their texts. A text whose
    `lang` is null or has no profile is compared with the closest major language.

    Null and empty texts have zero counts and null distances, and are not kept. If `references` is
    empty, only the count thresholds apply. Rows are processed independently, so duplicates are
    preserved. Other columns pass through, but an existing `output_col` is overwritten.
    """
    top_languages = references.orderBy(desc("n_texts"), "lang").take(n_major + 1)
    major_profiles = {
        row.lang: LanguageProfile.of(row.reference) for row in top_languages[:n_major]
    }
    evaluate = partial(
        _evaluate_text, _build_char_class_table(), major_profiles, limits
    )
    quality_udf = make_row_udf(lambda: evaluate, _QUALITY_SCHEMA)
    if len(top_languages) <= n_major:
        return docs.withColumn(output_col, quality_udf("text", "lang"))

    is_minor = isnotnull("lang") & ~col("lang").isin(
        sorted(major_profiles.keys() - {None})
    )
    profiles_df = references.select("lang", col("reference").alias(output_col))
    minor_df = skew_join(
        docs.filter(is_minor).drop(output_col), profiles_df, ["lang"], "left"
    )
    scored_major_df = docs.filter(~is_minor).withColumn(
        output_col, quality_udf("text", "lang")
    )
    return scored_major_df.unionByName(
        minor_df.withColumn(output_col, quality_udf("text", "lang", output_col))
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against language profiles fitted on the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, fit_language_profiles(docs)).select(
        "doc_id", "quality.*"
    )


def jensen_shannon_divergence(p: np.ndarray, q: np.ndarray) -> float:
    """Return the Jensen-Shannon divergence in bits. Its square root is the distance."""
    probabilities = np.concatenate([p, q])
    mixture = np.tile((p + q) / 2, 2)
    nonzero = probabilities > 0
    return max(
        0.0,
        float(
            probabilities[nonzero] @ np.log2(probabilities[nonzero] / mixture[nonzero])
        )
        / 2,
    )


def _evaluate_text(
    class_table: np.ndarray,
    references: Mapping[str | None, LanguageProfile],
    limits: QualityThresholds,
    text: str | None,
    lang: str | None,
    joined: Mapping[str, list] | None = None,
) -> tuple:
    if joined:
        references = {lang: LanguageProfile.of(joined)}
    text = text or ""
    text_bytes = text.encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.strip()]
    n_repeats = _count_repeat_words(words)
    counts = (
        len(words),
        len(text) - (len(text_bytes) - sum(map(len, words))),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeats,
    )
    too_short = len(words) < limits.min_words
    base_failed = too_short or 100 * n_repeats > limits.max_repeat_percent * len(words)
    if not words or not references:
        return *counts, base_failed, not base_failed, None, None

    class_shares = _char_class_distribution(class_table, text)
    word_counts = Counter(_normalise_words(text))

    def compute_divergences(profile: LanguageProfile) -> tuple[float, float, int]:
        common_counts = [word_counts[word] for word in profile.words]
        word_shares = _normalise_counts(
            [*common_counts, word_counts.total() - sum(common_counts)]
        )
        word_divergence = jensen_shannon_divergence(word_shares, profile.word_shares)
        return (
            word_divergence,
            jensen_shannon_divergence(class_shares, profile.class_shares),
            len(word_shares),
        )

    has_profile = lang is not None and lang in references
    word_divergence, char_divergence, n_bins = min(
        map(
            compute_divergences,
            [references[lang]] if has_profile else references.values(),
        )
    )
    within_limits = (
        char_divergence
        <= limits.max_char_distance**2
        + _sampling_divergence_bound(len(_CLASSES), len(text))
        and word_divergence
        <= limits.max_word_distance**2 + _sampling_divergence_bound(n_bins, len(words))
    )
    return (
        *counts,
        base_failed,
        within_limits and not base_failed,
        math.sqrt(char_divergence),
        math.sqrt(word_divergence),
    )


def _sampling_divergence_bound(n_bins: int, sample_size: int) -> float:
    """Return the mean plus two standard deviations of the divergence due to sampling error.

    The divergence of a sample from its source distribution is approximately a chi-squared variable
    divided by `8 ln 2` times the sample size.
    """
    dof = n_bins - 1
    return (dof + 2 * math.sqrt(2 * dof)) / (8 * math.log(2) * sample_size)


def _count_repeat_words(words: Sequence[bytes]) -> int:
    n = len(words)
    if n < 4:
        return 0
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, n)
    _, bigram_ids = np.unique(word_ids[:-2] * n + word_ids[1:-1], return_inverse=True)
    _, trigram_ids, trigram_counts = np.unique(
        bigram_ids * n + word_ids[2:], return_inverse=True, return_counts=True
    )
    return np.count_nonzero(np.convolve(trigram_counts[trigram_ids] > 1, [True] * 3))


def _normalise_words(text: str) -> list[bytes]:
    """Lowercase the text, strip common punctuation and split it into words."""
    return text.lower().encode().translate(None, b'.,;:?"()').split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts per language, flushing whenever the buffer exceeds its limit."""
    counts_by_lang: dict[str | None, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, word_counts = counts_by_lang.popitem()
            word_counts[b""] = word_counts.total()
            langs = pa.repeat(pa.scalar(lang, pa.string()), len(word_counts))
            yield pa.record_batch(
                {
                    "lang": langs,
                    "word": list(word_counts),
                    "n": list(word_counts.values()),
                }
            )

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            counts_by_lang[lang].update(_normalise_words(text.as_py() or ""))
            if sum(map(len, counts_by_lang.values())) > _MAX_BUFFERED_WORDS:
                yield from flush()
    yield from flush()


def _char_class_distribution(
    class_table: np.ndarray, text: str | None
) -> np.ndarray | None:
    if not text:
        return None
    classes = class_table.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    return np.bincount(classes, minlength=len(_CLASSES)) / len(text)


def _normalise_counts(counts: Sequence[float]) -> np.ndarray:
    total = sum(counts)
    return np.divide(counts, total) if total else np.full(len(counts), 1 / len(counts))


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        (
            _CAPITAL if c == "Lu" else _CHAR_CLASS_BY_CATEGORY.get(c[0], _SYMBOL)
            for c in categories
        ),
        np.uint8,
    )
    for chars, char_class in (
        ("\t\n\v\f\r", _SPACE),
        (_SENTENCE_PUNCTUATION, _STOP),
        (_SYMBOLS, _SYMBOL),
    ):
        table[list(map(ord, chars))] = char_class
    return table
