"""Train a toxicity model on labelled examples and score a corpus with it.

Training has three stages: learn the lexicon terms, classify their spelling variants as abusive or
benign, and fit the weights for a text's hits and their contexts.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    crc32,
    desc,
    explode,
    inline,
    size,
    when,
    xxhash64,
)

from carryover.llm.tables import bounded_sample, read_table
from carryover.llm.tasks import make_row_udf
from carryover.llm.toxicity_model import (
    PRIOR_WEIGHTS,
    QUOTED,
    REPORTED,
    SEED_TERMS,
    THRESHOLD,
    WORD_PATTERN,
    ToxicityModel,
    make_hit_finder,
    logistic,
    score_toxicity,
)
from carryover.runtime.scratch import materialize

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_RECURRING_MARKER = "+"
_MAX_TERM_LENGTH = 40
_MIN_PRECISION = 0.6
# A stem's gain (true positives minus false positives) must exceed both this count and this fraction
# of all toxic examples. An example's weight halves once it is covered and decays on each repeat.
_LEAST_GAIN, _LEAST_SHARE = 2.0, 0.01
_EXPLAINED_WEIGHT, _EXPLAINED_DECAY = 0.5, 0.8
# Pseudo-counts that smooth the learned confidence and context scores towards the model's priors.
_TRUST_EXAMPLES, _CONTEXT_EXAMPLES = 0.5, 5
_MAX_SPELLINGS = 300_000


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Train a model on at most `max_examples` of the `docs` that have a `toxic` value in `labels`.

    The tables are joined on `doc_id`. Rows with a null id, label or text are ignored. Texts are
    deduplicated and count as toxic if any of their labels is toxic. With no examples, the model
    contains only the seed terms.
    """
    doc_labels = (
        labels.select("doc_id", (col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = broadcast(bounded_sample(doc_labels, col("doc_id"), max_examples))
    labelled_docs = (
        docs.select("doc_id", "text").dropna().join(sampled_labels, "doc_id")
    )
    examples = materialize(
        labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    )
    model = _learn_lexicon(examples, seed_terms, max_terms)
    return _learn_weights(_learn_spellings(model, examples), examples)


def is_held_out() -> Column:
    """Return whether a row's `doc_id` is in the 25% split held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"),
        size("toxicity.hits").alias("n_hits"),
    )


def _distinct_words(text: str) -> list[str]:
    return [
        word
        for word in set(WORD_PATTERN.findall(text.lower()))
        if len(word) <= _MAX_TERM_LENGTH
    ]


def _word_stems(word: str) -> list[str]:
    """Return a word's prefixes, plus the whole word with a trailing space as an end marker."""
    return [f"{word} ", *(word[:n] for n in _STEM_LENGTHS if n < len(word))]


def _distinct_stems(text: str) -> list[str]:
    """Return a text's stems, plus a copy marked as recurring of each that several words share."""
    words = _distinct_words(text)
    stem_counts = Counter(
        [word[:n] for n in _STEM_LENGTHS for word in words if n < len(word)]
    )
    recurring_stems = (
        stem + _RECURRING_MARKER for stem, n in stem_counts.items() if n > 1
    )
    return [*stem_counts, *recurring_stems, *(f"{word} " for word in words)]


def _learn_lexicon(
    examples: DataFrame, seed_terms: Sequence[str], max_terms: int
) -> ToxicityModel:
    """Extend the seed terms with a small set of discriminative stems and the words they match.

    Selected stems cover the toxic examples and are rare in clean ones. Stems pool the counts of a
    term's inflections, which are too rare individually. A stem that also occurs in clean texts can
    still qualify by recurring within a text. Its confidence is then the precision of a single
    occurrence, so several hits are needed to reject a text.
    """

    def explode_tokens(tokenize: Callable, output_col: str, df: DataFrame) -> DataFrame:
        tokens = make_row_udf(lambda: tokenize, "array<string>")("text").alias("parts")
        tokenized_df = df.select(xxhash64("text").alias("example"), "toxic", tokens)
        return tokenized_df.select(
            "example", "toxic", explode("parts").alias(output_col)
        )

    stem_counts = materialize(
        explode_tokens(_distinct_stems, "stem", examples)
        .groupBy("stem")
        .agg(count_if("toxic").alias("n_toxic"), count("*").alias("n"))
        .filter(f"n_toxic > {_LEAST_GAIN}")
    )
    candidates = (
        stem_counts.filter(
            f"2 * n_toxic - n > {_LEAST_GAIN} AND n_toxic >= {_MIN_PRECISION} * n"
        )
        .orderBy(desc("n_toxic"), "stem")
        .limit(max_terms)
    )
    toxic_df = examples.filter("toxic")
    selected_stems = _greedy_set_cover(
        explode_tokens(_distinct_stems, "stem", toxic_df)
        .join(broadcast(candidates), "stem")
        .groupBy("stem", "n_toxic", "n")
        .agg(collect_list("example").alias("examples"))
        .collect(),
        max(_LEAST_GAIN, _LEAST_SHARE * toxic_df.count()),
    )
    selected_counts = (
        stem_counts.filter(col("stem").isin(selected_stems)).orderBy("stem").collect()
    )
    precision = {row.stem: row.n_toxic / (row.n + 1) for row in selected_counts}

    def get_confidence(word: str) -> float:
        return max(precision.get(stem, 0) for stem in _word_stems(word))

    matches_df = explode_tokens(
        lambda text: list(filter(get_confidence, _distinct_words(text))),
        "word",
        toxic_df,
    )
    top_words = (
        matches_df.groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .take(max_terms)
    )
    words = [row.word for row in top_words]
    stems = tuple(stem for stem in precision if not stem.endswith(" "))
    confidence = {(word, 0): get_confidence(word) for word in words} | {
        (s, 0): precision[s] for s in stems
    }
    return ToxicityModel(
        sorted({*map(str.lower, seed_terms), *words}), stems, trust=confidence
    )


def _greedy_set_cover(candidates: Sequence[Row], min_gain: float) -> list[str]:
    """Select stems by greedy set cover, which skips those that only co-occur with a toxic term.

    Ties in gain are broken in favour of the longest stem.
    """
    weights: dict[int, float] = defaultdict(lambda: 1.0)

    def gain(row: Row) -> float:
        return math.fsum(weights[example] for example in row.examples) - (
            row.n - row.n_toxic
        )

    selected, remaining = [], sorted(
        candidates, key=lambda row: (-len(row.stem), row.stem)
    )
    while remaining := [row for row in remaining if gain(row) > min_gain]:
        best = max(remaining, key=gain)
        selected.append(best.stem.removesuffix(_RECURRING_MARKER))
        remaining = [
            row
            for row in remaining
            if not _is_either_prefix(
                row.stem.removesuffix(_RECURRING_MARKER), selected[-1]
            )
        ]
        for example in best.examples:
            weights[example] = min(
                _EXPLAINED_WEIGHT, _EXPLAINED_DECAY * weights[example]
            )
    return selected


def _is_either_prefix(stem: str, other: str) -> bool:
    return stem.startswith(other) or other.startswith(stem)


def _learn_spellings(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Allowlist benign matches and lower the fuzzy-match confidence of terms with many of them."""
    # One clean occurrence is enough to allowlist a fuzzy match, but not an exact match.
    margin = when(col("edits") == 0, _LEAST_GAIN).otherwise(0)
    is_benign = 2 * count_if("toxic") + margin <= count("*")
    spellings = (
        score_toxicity(examples, model)
        .select(xxhash64("text").alias("example"), "toxic", inline("toxicity.hits"))
        .filter(col("context").bitwiseAND(QUOTED | REPORTED) == 0)
        .select("example", "toxic", "word", "term", "edits")
        .distinct()
        .groupBy("word", "term", "edits")
        .agg(is_benign.alias("innocent"), count("*").alias("n"))
        .orderBy(desc("n"), "word")
        .take(_MAX_SPELLINGS)
    )
    total_counts = Counter((row.term, row.edits) for row in spellings)
    abusive_counts = Counter(
        (row.term, row.edits) for row in spellings if not row.innocent
    )
    confidence = dict(model.trust)
    for row in spellings:
        if row.edits:
            key = row.term, row.edits
            abusive_rate = (abusive_counts[key] + _TRUST_EXAMPLES) / (
                total_counts[key] + _TRUST_EXAMPLES
            )
            confidence[key] = abusive_rate * model.trust_in(row)
    allowlist = frozenset(row.word for row in spellings if row.innocent)
    return replace(model, innocent=allowlist, trust=confidence)


def _learn_weights(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the regression, then score each context by its observed-to-predicted toxicity ratio."""

    def make_feature_extractor() -> Callable[[str], tuple | None]:
        find_hits = make_hit_finder(model)

        def extract_features(text: str) -> tuple | None:
            hits, n_words = find_hits(text)
            if not hits:
                return None
            return model.features(hits, n_words), model.worst_window(hits).context

        return extract_features

    evidence = make_row_udf(
        make_feature_extractor, "struct<features:array<double>,context:int>"
    )("text")
    rows = examples.select("toxic", evidence.alias("evidence")).collect()
    # Cap the background score so a text without hits is never rejected, even if recall is low.
    no_hit_labels = [row.toxic for row in rows if not row.evidence]
    background = min(
        (sum(no_hit_labels) + model.background) / (len(no_hit_labels) + 1),
        THRESHOLD / 2,
    )
    training_rows = sorted((*row.evidence, row.toxic) for row in rows if row.evidence)
    if not training_rows:
        return replace(model, background=background)

    features, contexts, labels = map(np.array, zip(*training_rows))
    weights = _fit_logistic_regression(features, labels)
    predicted = logistic(features @ weights)
    scores = {}
    for context in set(contexts.tolist()):
        observed = labels[
            contexts == context
        ].sum() + _CONTEXT_EXAMPLES * model.context_score(context)
        scores[context] = min(
            1.0, observed / (predicted[contexts == context].sum() + _CONTEXT_EXAMPLES)
        )
    return replace(
        model, weights=tuple(weights), context_scores=scores, background=background
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, n_iterations: int = 2000
) -> np.ndarray:
    """Fit a logistic regression with L2 regularisation towards the prior weights.

    Each iteration uses an upper bound on the Hessian, so it converges even on separable data.
    """
    prior = weights = np.array(PRIOR_WEIGHTS)
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    for _ in range(n_iterations):
        residuals = labels - logistic(features @ weights)
        weights = weights + inv_hessian_bound @ (
            features.T @ residuals - (weights - prior)
        )
    return weights
