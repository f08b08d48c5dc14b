"""Score toxicity using fuzzy lexicon matches weighted by their context.

A hit is a word within a small edit distance of a term. Its confidence reflects how often such
spellings were abusive in training. A text's hits and length give the probability that it contains
abusive words. This is multiplied by the score of its most toxic context window, which estimates
whether the words are used abusively: they may be quoted, reported or discussed, or addressed to
the reader.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from carryover.llm.fuzzy_lexicon import FuzzyLexicon, Match
from carryover.llm.tasks import make_row_udf

THRESHOLD = 0.3

# Common English insults used to seed the lexicon.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
)

# Words that report or discuss speech, and words that address the reader (en, de, fr, es).
_REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote writes called calling quoted quote word term slur insult "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dein bist toi vous eres usted".split()
)

# Bit flags for the context cues, and each cue's contribution to the prior log-odds of abuse.
QUOTED, REPORTED, ADDRESSED = 1, 2, 4
_BASE_LOG_ODDS = 0.8
_CUE_LOG_ODDS = {QUOTED: -3.2, REPORTED: -2.2, ADDRESSED: 1.2}

_WINDOW_WORDS = 5
_SEED_CONFIDENCE = 0.95
# Multipliers for a term's confidence at edit distances 0, 1 and 2.
_CONFIDENCE_BY_EDITS = (1.0, 0.85, 0.6)
# Before training, the regression returns the probability that at least one hit is a true positive.
PRIOR_WEIGHTS = (0.0, 1.0, 0.0, 0.0)
_TYPICAL_WORD_COUNT = 300

WORD_PATTERN = re.compile(r"\w+(?:[@$*!]\w+)*")
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]{1,400}"|[“„«][^“”»\n]{1,400}[“”»]|(?<!\w)[\'‘][^\'’\n]{1,400}[\'’](?!\w)|^>.*',
    re.MULTILINE,
)
_LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi")

_MAX_CACHED_WORDS = 300_000


class Hit(NamedTuple):
    """A fuzzy match of a word to a lexicon term, with its word index and context flags."""

    position: int
    word: str
    term: str
    edits: int
    context: int


_HITS_SCHEMA = (
    "array<struct<position:int,word:string,term:string,edits:int,context:int>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its learned parameters. The model also works untrained, with only `terms`.

    A word that extends one of the `stems` is also a hit. `innocent` is an allowlist of benign words
    that would otherwise match. `trust` maps (term, edit distance) to a confidence. `weights` are
    the logistic regression coefficients for `features`, and `background` is the score of a text
    without hits.
    """

    terms: Sequence[str] = SEED_TERMS
    stems: tuple[str, ...] = ()
    innocent: frozenset[str] = frozenset()
    trust: Mapping[tuple[str, int], float] = field(default_factory=dict)
    context_scores: Mapping[int, float] = field(default_factory=dict)
    weights: Sequence[float] = PRIOR_WEIGHTS
    background: float = 0.01

    def score(self, hits: Sequence[Hit], n_words: int) -> float:
        """Return the probability that a text with these hits is abusive."""
        if not hits:
            return self.background
        worst_hit = self.worst_window(hits)
        confidence_ratio = self.trust_in(worst_hit) / max(map(self.trust_in, hits))
        lexical_prob = logistic(np.dot(self.weights, self.features(hits, n_words)))
        return max(
            self.background,
            float(lexical_prob)
            * confidence_ratio
            * self.context_score(worst_hit.context),
        )

    def features(self, hits: Sequence[Hit], n_words: int) -> list[float]:
        """Return [intercept, log-odds of any true hit, log total confidence, log scaled length]."""
        confidences = {hit.word: self.trust_in(hit) for hit in hits}.values()
        prob_all_false = max(
            math.prod(1 - confidence for confidence in confidences), 1e-4
        )
        scaled_length = 0.5 + n_words / (2 * _TYPICAL_WORD_COUNT)
        return [
            1.0,
            math.log(1 / prob_all_false - 1),
            math.log(sum(confidences)),
            math.log(scaled_length),
        ]

    def worst_window(self, hits: Sequence[Hit]) -> Hit:
        """Return the hit with the highest product of confidence and context score."""
        return max(
            hits, key=lambda hit: self.trust_in(hit) * self.context_score(hit.context)
        )

    def trust_in(self, hit: Hit) -> float:
        """Return a hit's confidence: the probability that the matched word is abusive."""
        exact_confidence = self.trust.get((hit.term, 0), _SEED_CONFIDENCE)
        return self.trust.get(
            (hit.term, hit.edits), exact_confidence * _CONFIDENCE_BY_EDITS[hit.edits]
        )

    def context_score(self, context: int) -> float:
        """Return the probability that an abusive word is meant as abuse, given the context flags."""
        cue_log_odds = sum(
            log_odds for cue, log_odds in _CUE_LOG_ODDS.items() if context & cue
        )
        return self.context_scores.get(context) or float(
            logistic(_BASE_LOG_ODDS + cue_log_odds)
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Add a struct column with each text's overall `score`, from 0 to 1, and its `hits`.

    Null and empty texts get no hits and the background score. Rows are scored independently, so
    duplicates are preserved. Other columns pass through, but an existing `output_col` is replaced.
    """

    def make_scorer() -> Callable[[str | None], tuple]:
        find_hits = make_hit_finder(model)

        def score_text(text: str | None) -> tuple:
            hits, n_words = find_hits(text)
            return model.score(hits, n_words), hits

        return score_text

    score_udf = make_row_udf(make_scorer, f"struct<score:double,hits:{_HITS_SCHEMA}>")
    return docs.withColumn(output_col, score_udf(text_col))


def make_hit_finder(
    model: ToxicityModel,
) -> Callable[[str | None], tuple[list[Hit], int]]:
    """Build a function that returns a text's hits and word count, caching non-matching words."""
    terms = {term.translate(_LEETSPEAK_TRANSLATION): term for term in model.terms}
    lexicon = FuzzyLexicon(terms)
    negative_cache: set[str] = set()

    def match_word(word: str) -> Match | None:
        if word in model.innocent:
            return None
        if word[:-1].startswith(model.stems):
            return Match(0, next(filter(word.startswith, model.stems)))
        is_plain = word.isalpha() or word.isdigit()
        match = lexicon.match(
            word if is_plain else word.translate(_LEETSPEAK_TRANSLATION)
        )
        return match and Match(match.edits, terms[match.term])

    def find_hits(text: str | None) -> tuple[list[Hit], int]:
        text = (text or "").lower()
        words = WORD_PATTERN.findall(text)
        if len(negative_cache) > _MAX_CACHED_WORDS:
            negative_cache.clear()
        uncached_words = set(words) - negative_cache
        matches = {
            word: match for word in uncached_words if (match := match_word(word))
        }
        negative_cache.update(uncached_words.difference(matches))
        if not matches:
            return [], len(words)
        quotation_bounds = _quotation_bounds(text)
        hits = [
            Hit(
                i,
                word,
                matches[word].term,
                matches[word].edits,
                _context_flags(words, i, quotation_bounds),
            )
            for i, word in enumerate(words)
            if word in matches
        ]
        return hits, len(words)

    return find_hits


def _quotation_bounds(text: str) -> list[int]:
    """Return the word indices of quotation boundaries, alternating between start and end."""
    quote_offsets = [
        offset
        for quotation in _QUOTATION_PATTERN.finditer(text)
        for offset in quotation.span()
    ]
    word_offsets = (
        [word.start() for word in WORD_PATTERN.finditer(text)] if quote_offsets else []
    )
    return [bisect_left(word_offsets, offset) for offset in quote_offsets]


def _context_flags(
    words: Sequence[str], position: int, quotation_bounds: Sequence[int]
) -> int:
    window = words[max(0, position - _WINDOW_WORDS) : position + _WINDOW_WORDS + 1]
    return (
        QUOTED * (bisect_right(quotation_bounds, position) % 2)
        + REPORTED * (not _REPORTED_SPEECH_WORDS.isdisjoint(window))
        + ADDRESSED * (not _SECOND_PERSON_WORDS.isdisjoint(window))
    )


def logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
