"""Parse pipe-delimited lines into typed records, with a reason for each line that fails."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    regexp_replace,
    translate,
    when,
)

from carryover.functions.fields import strip_carriage_return
from carryover.functions.times import epoch_seconds
from carryover.model import (
    ARRIVAL_ORDER_COLUMNS,
    INTEGER,
    MASK,
    TIME,
    RecordLayout,
    TargetTable,
)
from carryover.operators.frames import with_columns_computed_once, filter_by_targets

BLANK = "blank"
# Line number of the blank placeholder row that represents an empty file.
EMPTY_FILE_LINE_NO = 0


def parse_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse `line_text` into the layout's fields and add a `reason` column.

    `reason` is null for a well-formed line. Otherwise the fields are null and `reason` is the first
    match among `blank`, `field_count`, `bad_number`, `bad_time` and `missing_key`. Lines are split
    here rather than by the CSV reader, which drops blank lines, rounds extra decimal places and
    doesn't report why it rejected a line.
    """
    content_df = lines.withColumn("_content", strip_carriage_return("line_text"))
    cast_exprs = (
        f"try_cast(nullif({_field_expr(layout, name)}, '') AS {field.sql_type}) AS {name}"
        for name, field in layout.fields.items()
    )
    return (
        _with_rejection_reason(content_df, layout)
        .withColumn("_fields", _split_if("reason IS NULL"))
        .selectExpr(*lines.columns, "reason", *cast_exprs)
    )


def parse_chunks(lines: DataFrame, target: TargetTable) -> DataFrame:
    """Apply `parse_lines` to the chunk lines of one billing table."""
    return parse_lines(filter_by_targets(lines, [target]), target.layout)


def get_valid_chunk_records(lines: DataFrame, target: TargetTable) -> DataFrame:
    """Return the fields and arrival order of one billing table's well-formed chunk lines."""
    return (
        parse_chunks(lines, target)
        .filter(is_accepted())
        .select(*target.fields, *ARRIVAL_ORDER_COLUMNS)
    )


def repair_chunks(lines: DataFrame, target: TargetTable) -> DataFrame:
    """Return one billing table's chunk lines with common spreadsheet export errors fixed.

    Removes double quotes and commas from each malformed line, then a trailing pipe if the line has
    exactly one extra field. Other lines are unchanged.
    """
    cleaned_text = translate(strip_carriage_return("line_text"), '",', "")
    trailing_pipe_pattern = rf"\A((?:[^|]*\|){{{len(target.fields) - 1}}}[^|]*)\|\z"
    repaired_text = when(
        is_rejected(), regexp_replace(cleaned_text, trailing_pipe_pattern, "$1")
    )
    parsed_df = parse_chunks(lines, target)
    return parsed_df.withColumn(
        "line_text", coalesce(repaired_text, "line_text")
    ).select(*lines.columns)


def is_real_line() -> Column:
    """Whether a row is an actual line rather than an empty-file placeholder."""
    return ~col("line_no").eqNullSafe(EMPTY_FILE_LINE_NO)


def is_accepted() -> Column:
    """Whether a line passed validation."""
    return expr("reason IS NULL")


def is_blank() -> Column:
    """Whether a line is blank, and so neither accepted nor rejected."""
    return expr(f"reason <=> '{BLANK}'")


def is_rejected() -> Column:
    """Whether a non-blank line failed validation."""
    return expr(f"reason IS NOT NULL AND reason != '{BLANK}'")


def clear_accepted_line_text(validated_df: DataFrame) -> DataFrame:
    """Null out `line_text` before storing lines, except on rejects, which need it for quarantine."""
    return validated_df.withColumn("line_text", when(is_rejected(), col("line_text")))


def _with_rejection_reason(content_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add `reason`, validating field by field only the lines that miss the fast-path regex."""
    n_fields = len(layout.fields)
    malformed_reason = expr(rf"""CASE WHEN trim(_content) = '' THEN '{BLANK}'
                  WHEN size(split(_content, r'\|', {n_fields + 1})) != {n_fields} THEN 'field_count'
                  ELSE 'bad_number' END""")

    def any_field_matches(
        names: Iterable[str], predicate: Callable[[str], Column]
    ) -> Column:
        return reduce(
            or_, (predicate(_field_expr(layout, name)) for name in names), lit(False)
        )

    reason = (
        when(col("_usual"), None)
        .when(isnull("_fields"), malformed_reason)
        .when(
            any_field_matches(layout.names_of(INTEGER, MASK), _overflows_bigint),
            "bad_number",
        )
        .when(any_field_matches(layout.names_of(TIME), _is_invalid_time), "bad_time")
        .when(any_field_matches(layout.key, _is_empty), "missing_key")
    )
    prechecked_df = content_df.selectExpr(
        "*", f"_content RLIKE r'{layout.usual}' AS _usual"
    ).withColumn(
        "_fields", _split_if(f"NOT _usual AND _content RLIKE r'{layout.pattern}'")
    )
    return with_columns_computed_once(prechecked_df, {"reason": reason})


def _split_if(condition: str) -> Column:
    return expr(rf"if({condition}, split(_content, r'\|'), NULL)")


def _field_expr(layout: RecordLayout, name: str) -> str:
    return f"trim(get(_fields, {list(layout.fields).index(name)}))"


def _is_empty(text: str) -> Column:
    return expr(f"{text} = ''")


def _overflows_bigint(text: str) -> Column:
    return expr(f"{text} != '' AND try_cast({text} AS bigint) IS NULL")


def _is_invalid_time(text: str) -> Column:
    return ~_is_empty(text) & isnull(epoch_seconds(text))
