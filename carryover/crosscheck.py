"""Reference implementations of the jobs in plain DuckDB SQL, used as an independent cross-check.

Each statement is named after its job, lives in the `sql` directory next to it, and reads the input
tables as views. `${name}` includes another file as a parenthesized subquery, and `${name:x}` also
substitutes `x` for `$argument` in that file. Only the tests run these statements.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?::([^}]+))?\}")


def list_statement_names() -> frozenset[str]:
    """Return the names of all SQL statements and shared fragments."""
    return frozenset(_SQL_FILES)


def render_statement(name: str, argument: str | None = None) -> str:
    """Return the named SQL statement with its includes expanded recursively."""
    sql = (
        _SQL_FILES[name]
        .read_text(encoding="utf-8")
        .replace("$argument", argument or "")
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_statement(*match.groups())})", sql
    )
