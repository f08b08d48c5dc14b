"""String and array column expressions shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    element_at,
    flatten,
    from_json,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    try_element_at,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 128


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def extract_all_matches(text: Column | str, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches. Null text is treated as empty."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that is parsed once and is a single plan node regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse the result throughout `body`.

    Spark does not eliminate common subexpressions inside lambdas, so it would otherwise recompute
    them for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an integer array, with a leading 0 as the identity of `combine`.

    Each append copies the array, so blocks are scanned separately and then merged using a scan of
    their last elements.
    """

    def sequential_scan(values: Column) -> Column:
        return aggregate(
            values,
            array(lit(0)),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def scan_blocks(values: Column) -> Column:
        block_starts = sequence(lit(1), size(values) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(
            block_starts,
            lambda start: F.slice(
                sequential_scan(F.slice(values, start, _SCAN_BLOCK_SIZE)),
                2,
                _SCAN_BLOCK_SIZE,
            ),
        )

    def merge_blocks(blocks: Column) -> Column:
        return bind_once(
            sequential_scan(
                transform(blocks, lambda block: try_element_at(block, lit(-1)))
            ),
            lambda offsets: transform(
                blocks,
                lambda block, i: transform(block, lambda x: combine(offsets[i], x)),
            ),
        )

    return array_prepend(
        flatten(bind_once(bind_once(numbers, scan_blocks), merge_blocks)), 0
    )
