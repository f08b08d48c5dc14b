"""Definitions of the two legacy feeds, the two target billing tables, and their file layouts."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame


class Tables(Protocol):
    """A lookup of tables by name, such as a warehouse, an open release or a plain dict."""

    def __getitem__(self, name: str) -> DataFrame: ...

    def __contains__(self, name: str) -> bool: ...


@dataclass(frozen=True)
class FieldType:
    """A field's parsed SQL type and the regular expressions that validate its raw text.

    All valid text matches `pattern`. `usual` is a stricter fast path that matches only valid text,
    so most lines skip further checks. Text that matches only `pattern` still needs those checks.
    """

    sql_type: str
    pattern: str
    usual: str


def _amount_field_type(integer_digits: int, scale: int) -> FieldType:
    pattern = rf"[+-]?(?:[0-9]{{1,{integer_digits}}}+(?:\.[0-9]{{0,{scale}}})?|\.[0-9]{{1,{scale}}})"
    return FieldType(
        f"decimal({integer_digits + scale},{scale})", pattern, usual=pattern
    )


INTEGER = FieldType("bigint", r"[+-]?[0-9]++", usual=r"[0-9]{1,18}+")
# A flag mask is an integer whose exact text matters, so it stays a string until it is decoded.
MASK = FieldType("string", INTEGER.pattern, INTEGER.usual)
TIME = FieldType(
    "string",
    r"[^|]++",
    usual=(
        r"[1-9][0-9]{3}-(?:0[1-9]|1[0-2])-"
        r"(?:0[1-9]|1[0-9]|2[0-8]|(?<!02-)(?:29|30)|(?<=0[13578]-|1[02]-)31)"
        r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"
    ),
)
EXTRACT_AMOUNT = _amount_field_type(20, 4)
CHUNK_AMOUNT = _amount_field_type(22, 8)


@dataclass(frozen=True, eq=False)
class RecordLayout:
    """The schema of a pipe-delimited line: its ordered fields and its required key fields."""

    fields: dict[str, FieldType]
    key: tuple[str, ...] = ()

    @property
    def pattern(self) -> str:
        """A regular expression for a line with the expected fields, each empty or well-formed."""
        field_patterns = (
            f" *+(?:{field.pattern})? *+" for field in self.fields.values()
        )
        return r"\A" + r"\|".join(field_patterns) + r"\z"

    @property
    def usual(self) -> str:
        """A fast-path regular expression that matches most valid lines and no invalid ones."""
        field_patterns = (
            field.usual if name in self.key else f"(?:{field.usual})?"
            for name, field in self.fields.items()
        )
        return r"\A" + r"\|".join(field_patterns) + r"\z"

    def names_of(self, *types: FieldType) -> list[str]:
        """Return the names of the fields that have one of the given types."""
        return [name for name, field in self.fields.items() if field in types]


@dataclass(frozen=True)
class Feed:
    """A type of legacy record and the columns that map it to the billing system."""

    name: str
    table: str
    owner_key: str
    owner_kind: str
    code: str
    layout: RecordLayout


BALANCE = Feed(
    name="balance",
    table="balance_feed",
    owner_key="accountkey",
    owner_kind="account",
    code="acctbalancetype",
    layout=RecordLayout(
        {
            "acctbalanceid": INTEGER,
            "applytime": TIME,
            "expiretime": TIME,
            "accountkey": INTEGER,
            "amount0": EXTRACT_AMOUNT,
            "amount1": EXTRACT_AMOUNT,
            "acctbalancetype": INTEGER,
            "homecbp": INTEGER,
            "interflagset": MASK,
        }
    ),
)

ACCUMULATOR = Feed(
    name="accumulator",
    table="accumulator_feed",
    owner_key="subskey",
    owner_kind="service",
    code="cumulateid",
    layout=RecordLayout(
        {
            "subskey": INTEGER,
            "cumulateid": INTEGER,
            "applytime": TIME,
            "expiretime": TIME,
            "amount": EXTRACT_AMOUNT,
            "preamount": EXTRACT_AMOUNT,
            "interflagset": MASK,
            "homecpb": INTEGER,
        }
    ),
)

# Listed in the load order of a full migration.
FEEDS = (BALANCE, ACCUMULATOR)

# Extract file kinds: a shard's raw dump, and the validated copy that supersedes it.
RAW_EXTRACT = "extract"
VALID_EXTRACT = "valid_extract"


@dataclass(frozen=True)
class TargetTable:
    """A billing table and the chunk files that are loaded into it.

    `zero_column` is the only column missing from the chunk files; it defaults to 0 in new rows.
    """

    table: str
    kind: str
    resource: str
    zero_column: str
    layout: RecordLayout

    @property
    def key(self) -> list[str]:
        """The columns of the table's unique key."""
        return list(self.layout.key)

    @property
    def fields(self) -> list[str]:
        """The columns of a chunk line, in order."""
        return list(self.layout.fields)

    @property
    def columns(self) -> list[str]:
        """The columns of the table, in order."""
        return [*self.fields, self.zero_column]


HEADERS = TargetTable(
    table="balance_headers",
    kind="header_chunk",
    resource="rec_id",
    zero_column="credit_profile",
    layout=RecordLayout(
        {"obj_id0": INTEGER, "rec_id": INTEGER}, key=("obj_id0", "rec_id")
    ),
)

SUB_BALANCES = TargetTable(
    table="sub_balances",
    kind="sub_chunk",
    resource="rec_id2",
    zero_column="subtype",
    layout=RecordLayout(
        {
            "obj_id0": INTEGER,
            "rec_id": INTEGER,
            "rec_id2": INTEGER,
            "current_bal": CHUNK_AMOUNT,
            "valid_from": INTEGER,
            "valid_to": INTEGER,
        },
        key=("obj_id0", "rec_id2", "rec_id"),
    ),
)

# Parent tables come before their child tables.
TARGETS = (HEADERS, SUB_BALANCES)

# Sort columns that define the arrival order of a delivery's lines.
ARRIVAL_ORDER_COLUMNS = ("shard", "file_path", "line_no")
