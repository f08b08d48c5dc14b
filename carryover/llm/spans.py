"""Column expressions for spans: structs of `kind`, `start` and exclusive `end`, in code points."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    concat,
    concat_ws,
    element_at,
    floor,
    format_string,
    greatest,
    length,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from carryover.llm.expressions import (
    extract_all_matches,
    bind_once,
    null_to_empty,
    prefix_scan,
)

_PAGE_CHARS = 1024


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of each leftmost non-overlapping, non-empty match.

    End offsets are the prefix sums of the lengths of the matches and the gaps before them.
    """

    def add_offsets(matches: Column) -> Column:
        segment_lengths = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(null_to_empty(match)),
        )
        return bind_once(
            prefix_scan(segment_lengths, operator.add),
            lambda ends: transform(
                matches,
                lambda match, i: struct(
                    (ends[i + 1] - length(match)).alias("start"),
                    ends[i + 1].alias("end"),
                    match.alias("value"),
                ),
            ),
        )

    return bind_once(
        extract_all_matches(text, pattern),
        lambda matches: when(size(matches) > 0, add_offsets(matches)).otherwise(
            array()
        ),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a marker for its kind, such as `[EMAIL]`.

    Overlapping spans share one marker. Text without spans, including null text, is unchanged.
    """

    def replace_spans(sorted_spans: Column, max_ends: Column, pages: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = _paged_substring(pages, max_ends[i], span.start)
            marker = format_string("[%s]", upper(span.kind))
            return when(span.start >= max_ends[i], concat(gap, marker))

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def redact(sorted_spans: Column) -> Column:
        pages = extract_all_matches(text, f"(?s).{{1,{_PAGE_CHARS}}}+")
        context = struct(
            prefix_scan(sorted_spans.end, greatest).alias("covered"),
            pages.alias("pages"),
        )
        return bind_once(
            context, lambda ctx: replace_spans(sorted_spans, ctx.covered, ctx.pages)
        )

    spans_by_start = array_sort(spans, lambda a, b: a.start - b.start)
    return when(size(spans) > 0, bind_once(spans_by_start, redact)).otherwise(text)


def span_report_columns(
    base_spans: Column, spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Build report columns that summarise findings without exposing the matched text.

    `n_<kind>` and `base_sha256` are computed from `base_spans`, the plain regex matches. The
    `spans` column lists all spans as comma-separated `kind:start:end` entries.
    """

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("bigint")

    def serialize(span_array: Column) -> Column:
        entries = transform(
            span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(serialize(base_spans), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return the substring [`start`, `end`) of a text that is split into fixed-size pages.

    `substring` scans from the start of the string, so extracting many spans from the full text
    would take quadratic time.
    """
    first_page, last_page = (
        floor(offset / _PAGE_CHARS).cast("int") for offset in (start, end)
    )
    page_text = array_join(
        F.slice(pages, first_page + 1, last_page - first_page + 1), ""
    )
    return substring(page_text, start % _PAGE_CHARS + 1, end - start)
