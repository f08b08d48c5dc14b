"""Detect credentials with known regex patterns and a pair of character-level Markov models.

One model is trained on random strings and the other on ordinary identifiers. A long token is
flagged as a secret if the log-likelihood ratio between the two models exceeds a threshold. Training
and scanning use DataFrame expressions, and scanning requires no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    get,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from carryover.llm.expressions import extract_all_matches, nested_literal, bind_once
from carryover.llm.spans import find_match_spans, redact_spans, span_report_columns
from carryover.llm.tables import bounded_sample, read_table

# Known credential formats: assignments to sensitive names, access key ids and long hex strings.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
_MIN_ASSIGNED_LENGTH = 8

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
_PLAIN_WORD_PATTERN = r"(?<![A-Za-z0-9+/])[A-Z]?[a-z]{2,30}(?![A-Za-z0-9+/])"

# Interpolation weight of the character-class backoff model in each transition probability.
_BACKOFF_WEIGHT = 0.2

# Common source code words, used alongside corpus words to generate synthetic identifiers.
_CODE_WORDS = (
    "abstract access account add address application array async author backup base batch body "
    "buffer build byte cache callback change check child class click client close column command "
    "config connection content context control copy count create current data debug default delete "
    "display document download element engine error event exception execute export factory fetch "
    "field file filter find first format frame function get global group handler hash header "
    "height helper image import index input instance item java job json key label layout length "
    "level library limit link list load local lock manager map max message method model module "
    "name network next node number object offset open option order output package page parse path "
    "pool project property provider proxy public query queue read record remove request response "
    "result retry row save schema search select server service session set size socket source "
    "start state status stream string system table task test text thread time type update user "
    "util valid value version view width window with work write zone"
)


@dataclass(frozen=True)
class MarkovModels:
    """Log-likelihood ratios (random vs. ordinary) for every character transition."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score how random a token is, in nats. Characters outside the alphabet contribute zero."""
        ratios = nested_literal(list(self.log_ratios), "array<double>")

        def sum_log_ratios(codes: Column) -> Column:
            def transition_score(code: Column, i: Column) -> Column:
                return coalesce(
                    ratios[get(codes, i - 1) * len(_ALPHABET) + code], lit(0.0)
                )

            return aggregate(
                transform(codes, transition_score), lit(0.0), lambda acc, x: acc + x
            )

        def alphabet_index(char: Column) -> Column:
            position = F.position(char, lit(_ALPHABET))
            return when(position > 0, position - 1)

        return bind_once(transform(split(token, ""), alphabet_index), sum_log_ratios)


def train_markov_models(samples: DataFrame) -> MarkovModels:
    """Train both models on all `samples` (`token`, `is_random`), skipping nulls.

    Only bigram counts are collected to the driver, and the alphabet size bounds their number. A
    label with no samples gets uniform transitions between character classes.
    """
    bigrams = regexp_extract_all("token", lit("(?=([A-Za-z0-9+/_-]{2}))"), 1)
    bigrams_df = samples.dropna(subset="is_random").select(
        "is_random", explode(bigrams).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams_df.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][bigram] = count
    random_probs = _transition_probabilities(counts[True])
    ordinary_probs = _transition_probabilities(counts[False])
    return MarkovModels(
        tuple(round(math.log(r / o), 3) for r, o in zip(random_probs, ordinary_probs))
    )


def build_training_samples(
    docs: DataFrame, max_docs: int = 500, n_generated: int = 20_000
) -> DataFrame:
    """Generate synthetic training samples for a corpus with no labelled secrets.

    Negative samples are identifiers in common naming styles, built from adjacent words in up to
    `max_docs` documents and from `n_generated` pairs of source code words. Positive samples are
    `n_generated` hash digests in common encodings.
    """
    ids_df = docs.sparkSession.range(n_generated)
    sampled_docs = bounded_sample(
        docs.select("doc_id", "text"), col("doc_id"), max_docs
    )
    adjacent_words = bind_once(
        extract_all_matches("text", _PLAIN_WORD_PATTERN),
        lambda words: transform(words, lambda word, i: array(word, get(words, i + 1))),
    )
    code_words = _CODE_WORDS.split()
    word_indices = (pmod(F.hash("id", lit(salt)), len(code_words)) for salt in (0, 1))
    word_pairs = (
        sampled_docs.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
        )
        .select(explode(adjacent_words).alias("words"))
        .union(
            ids_df.select(
                array(
                    *(
                        nested_literal(code_words, "array<string>")[i]
                        for i in word_indices
                    )
                )
            )
        )
    )
    ordinary_df = word_pairs.select(_generate_identifier(col("words")), lit(False))
    random_df = ids_df.select(_generate_random_string(col("id")), lit(True))
    return ordinary_df.union(random_df).toDF("token", "is_random")


def find_secrets(
    docs: DataFrame,
    models: MarkovModels,
    threshold: float = 12.0,
    text_col: str = "text",
    output_col: str = "secrets",
) -> DataFrame:
    """Scan each full text and add its secret spans (`kind`, `start`, `end`).

    Spans are sorted by start and then by kind: the keys of `PATTERNS`, followed by `random`. A
    `random` span is a token of 16 or more characters that contains a letter and whose
    log-likelihood ratio exceeds `threshold` nats. Spans of different kinds may overlap.

    Null and empty texts have no spans. Rows are scanned independently, so duplicates are preserved.
    Other columns pass through, but an existing `output_col` is overwritten.
    """
    validators = {
        "assign": lambda match: (
            length(regexp_extract(match.value, PATTERNS["assign"], 2))
            >= _MIN_ASSIGNED_LENGTH
        ),
        "random": lambda match: (
            (models.log_likelihood_ratio(match.value) > threshold)
            & match.value.rlike("[A-Za-z]")
        ),
    }

    def find_spans(rank: int, kind: str, pattern: str) -> Column:
        matches = find_match_spans(col(text_col), pattern)
        return transform(
            F.filter(matches, validators[kind]) if kind in validators else matches,
            lambda match: struct(
                match.start.alias("start"),
                lit(rank).alias("rank"),
                match.end.alias("end"),
                lit(kind).alias("kind"),
            ),
        )

    ranked_patterns = enumerate({**PATTERNS, "random": _TOKEN_PATTERN}.items())
    sorted_spans = sort_array(
        concat(*(find_spans(rank, *item) for rank, item in ranked_patterns))
    )
    fields = ("kind", "start", "end")
    secret_spans = transform(
        sorted_spans, lambda span: struct(*(span[f].alias(f) for f in fields))
    )
    return docs.withColumn(output_col, secret_spans)


def redact_secrets(
    docs: DataFrame,
    models: MarkovModels,
    text_col: str = "text",
    output_col: str = "secrets",
) -> DataFrame:
    """Run `find_secrets` and replace each span in the text with a marker such as `[ACCESS]`."""
    scanned_df = find_secrets(docs, models, text_col=text_col, output_col=output_col)
    return scanned_df.withColumn(text_col, redact_spans(col(text_col), col(output_col)))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's pattern-matched secrets and list all spans, including random tokens."""
    docs = read_table(spark, data_dir, "documents")
    scanned_df = find_secrets(docs, train_markov_models(build_training_samples(docs)))
    spans = col("secrets")
    pattern_spans = F.filter(spans, lambda span: span.kind != "random")
    return scanned_df.select(
        "doc_id", *span_report_columns(pattern_spans, spans, list(PATTERNS))
    )


def _transition_probabilities(counts: Mapping[str, int]) -> list[float]:
    """Return the flattened character transition matrix, smoothed with class-level transitions."""
    char_to_class = {char: chars for chars in _CHAR_CLASSES for char in chars}
    char_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_counts[char_to_class[first], char_to_class[second]] += count
        class_totals[char_to_class[first]] += count

    def probability(first: str, second: str) -> float:
        source = char_to_class[first]
        target = char_to_class[second]
        backoff_prob = (
            (class_counts[source, target] + 1)
            / (class_totals[source] + len(_CHAR_CLASSES))
            / len(target)
        )
        bigram_prob = (counts[first + second] + backoff_prob) / (char_totals[first] + 1)
        return (1 - _BACKOFF_WEIGHT) * bigram_prob + _BACKOFF_WEIGHT * backoff_prob

    return [probability(*bigram) for bigram in product(_ALPHABET, repeat=2)]


def _generate_identifier(words: Column) -> Column:
    """Format two words as an identifier, path or numbered name, choosing the style by hash."""
    phrase = array_join(words, " ")
    number = pmod(xxhash64(words), 2100).cast("string")
    camel_case = replace(initcap(phrase), lit(" "))
    styles = [
        camel_case,
        concat(camel_case, number),
        array_join(words, ""),
        concat_ws("_", words[0], number, words[1]),
        array_join(words, "-"),
        array_join(words, "/"),
        upper(array_join(words, "_")),
    ]
    return elt(pmod(F.hash(words), len(styles)) + 1, *styles)


def _generate_random_string(seed: Column) -> Column:
    """Encode the seed's digest as hex, standard or URL-safe base64, or single-case alphanumerics."""
    digest = sha2(seed.cast("string"), 256)
    base64 = left(F.base64(unhex(digest)), lit(40))
    alphanumeric = translate(base64, "+/", "")
    encodings = [
        left(digest, lit(40)),
        base64,
        translate(base64, "+/", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
    ]
    return elt((seed % len(encodings) + 1).cast("int"), *encodings)
