"""Detect e-mail addresses, IP addresses, card numbers and phone numbers, even when obfuscated.

A cascade of transducers normalises invisible characters, homoglyphs, spelled-out digits, and "at"
and "dot" written as words. Each transducer records the edits that changed the text's length, so an
identifier detected in the normalised text maps back to its exact offsets in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carryover.llm.spans import redact_spans, span_report_columns
from carryover.llm.tables import read_table
from carryover.llm.tasks import make_row_udf

# Map Cyrillic and Greek letters, dashes and full stops to the ASCII characters they resemble.
_HOMOGLYPHS = str.maketrans(
    "аеорсухіјѕАВЕКМНОРСТХ" "αινορΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–−。",
    "aeopcyxijsABEKMHOPCTX" "aivopABEZHIKMNOPTYX" "-----.",
)
_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# The soft hyphen, zero-width spaces and joiners, direction marks and the byte order mark.
_INVISIBLE_CHARS_PATTERN = r"[­​-‏⁠﻿]+"


class Span(NamedTuple):
    """An identifier's source offsets. `disguised` is set if it only matched after normalisation."""

    kind: str
    start: int
    end: int
    disguised: bool = False


class Edit(NamedTuple):
    """A range in a transducer's output and the corresponding range in its input."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrites every match of a pattern. Equal-length replacements map character by character."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and an ordered list of the edits that changed its length."""
        edits = [Edit(0, 0, 0, 0)]

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != match.end() - match.start():
                start = match.start() + edits[-1].end - edits[-1].source_end
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


def find_personal_data(
    docs: DataFrame, text_col: str = "text", output_col: str = "personal_data"
) -> DataFrame:
    """Add each full text's PII spans (`kind`, `start`, `end`, `disguised`), by kind and start.

    Null and empty texts have no spans. Rows are processed independently, so duplicates are kept.
    Spans may overlap. Other columns pass through, but an existing `output_col` is overwritten.
    """
    find_spans = partial(_find_spans, _build_transducers())
    spans_schema = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"
    return docs.withColumn(
        output_col, make_row_udf(lambda: find_spans, spans_schema)(text_col)
    )


def redact_personal_data(
    docs: DataFrame, text_col: str = "text", output_col: str = "personal_data"
) -> DataFrame:
    """Run `find_personal_data` and replace each span with a placeholder such as `[EMAIL]`."""
    annotated_df = find_personal_data(docs, text_col, output_col)
    return annotated_df.withColumn(
        text_col, redact_spans(col(text_col), col(output_col))
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated identifiers by kind, and list the offsets of all spans."""
    annotated_df = find_personal_data(read_table(spark, data_dir, "documents"))
    spans = col("personal_data")
    unobfuscated_spans = F.filter(spans, lambda span: ~span.disguised)
    return annotated_df.select(
        "doc_id", *span_report_columns(unobfuscated_spans, spans, list(_DETECTORS))
    )


def _find_spans(transducers: list[Transducer], text: str | None) -> list[Span]:
    normalised = text = text or ""
    edit_history = []
    for transducer in transducers:
        normalised, edits = transducer.apply(normalised)
        edit_history.append(edits)

    spans = set(_detect_spans(text))
    if normalised != text:
        for kind, start, end, _ in _detect_spans(normalised):
            for edits in reversed(edit_history):
                start = _map_to_source_range(edits, start)[0]
                end = _map_to_source_range(edits, end - 1)[1]
            if Span(kind, start, end) not in spans:
                spans.add(Span(kind, start, end, disguised=True))
    kinds = list(_DETECTORS)
    return sorted(
        spans, key=lambda span: (kinds.index(span.kind), span.start, span.end)
    )


def _map_to_source_range(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the range of a transducer's input that produced the output character at `position`."""
    edit = edits[bisect_right(edits, position, key=lambda edit: edit.start) - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1


def _build_transducers() -> list[Transducer]:
    """Build the normalisation transducers in the order they are applied."""
    ascii_translation = _build_ascii_translation()
    digit_pattern = "|".join(_DIGIT_WORDS)

    def build_bracketed_pattern(word: str) -> str:
        return rf" ?[\[({{<] ?(?:{word}) ?[\])}}>] ?"

    def compile_with_lookahead(pattern: str, first_chars: str) -> re.Pattern:
        """Compile with a lookahead on `first_chars`, which lets the search skip most of the text."""
        return re.compile(
            rf"(?=[{first_chars}])(?:{pattern})", re.ASCII | re.IGNORECASE
        )

    dot_pattern = build_bracketed_pattern(r"dot|\.") + r"| dot (?=\w)"
    # A bare "at" is common in prose, so match it only before a host whose dot is also obfuscated.
    at_pattern = (
        build_bracketed_pattern("at|@")
        + rf"| @ | at (?=[\w.-]{{1,253}}(?:{dot_pattern}))"
    )
    return [
        Transducer(re.compile(_INVISIBLE_CHARS_PATTERN), lambda _: ""),
        Transducer(
            re.compile("[^\x00-\x7fÀ-ÿ]+"), lambda m: m[0].translate(ascii_translation)
        ),
        Transducer(
            compile_with_lookahead(rf"({at_pattern})|{dot_pattern}", r" \[({<"),
            lambda m: "@" if m[1] else ".",
        ),
        Transducer(
            compile_with_lookahead(
                rf"\b(?:({digit_pattern})\b(?:[ -](?=(?:{digit_pattern})\b))?|plus (?=[0-9]|(?:{digit_pattern})\b))",
                "".join(word[0] for word in (*_DIGIT_WORDS, "plus")),
            ),
            lambda m: str(_DIGIT_WORDS.index(m[1].lower())) if m[1] else "+",
        ),
    ]


def _build_ascii_translation() -> dict[int, int]:
    """Map homoglyphs, Unicode digits, and fullwidth, circled and mathematical forms to ASCII."""
    translation = dict(_HOMOGLYPHS)
    for char in map(chr, range(0x80, 0x20000)):
        normalised = (
            str(int(char)) if char.isdecimal() else unicodedata.normalize("NFKC", char)
        )
        if len(normalised) == 1 and normalised.isascii():
            translation[ord(char)] = ord(normalised)
    return translation


def _detect_spans(text: str) -> Iterator[Span]:
    """Yield each detector's leftmost non-overlapping matches that pass validation."""
    if any(char in text for char in "@0123456789"):
        for kind, (pattern, is_valid) in _DETECTORS.items():
            yield from (
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            )


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    """Return whether `value` has 16 to 19 digits and passes the Luhn check."""
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 8 <= sum(map(str.isdigit, value)) <= 15


# (*SKIP) resumes after a failed run instead of retrying inside it, which would take quadratic time.
_DETECTORS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9]+(?:[ -][0-9]+)*"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
