"""Validate JSON values against JSON Schemas using column expressions on Spark's variant type."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    forall,
    length,
    lit,
    map_contains_key,
    map_entries,
    parse_json,
    to_json,
    when,
)

# Regexes that identify each JSON type from its canonical serialisation.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "number": r"^-?[0-9]",
    "integer": r"^-?[0-9]+(\.0)?$",
    "boolean": "^[tf]",
    "null": "^n",
}
_ANNOTATION_KEYWORDS = {"title", "description", "default", "examples", "$schema"}


def conforms_to_schema(value: Column, schema: Mapping | bool) -> Column:
    """Return whether a variant conforms to a schema. Never null; a missing value always fails.

    Supported keywords are `type`, `enum`, `properties`, `required`, `additionalProperties`,
    `items`, `minimum`, `maximum`, `minLength`, `maxLength` and `pattern`. Any other validation
    keyword raises an error, since ignoring it would accept invalid values.
    """
    if isinstance(schema, bool):
        return value.isNotNull() & schema
    checks = (
        _check_keyword(value, keyword, schema)
        for keyword in schema
        if keyword not in _ANNOTATION_KEYWORDS
    )
    return reduce(
        operator.and_, (coalesce(c, lit(True)) for c in checks), value.isNotNull()
    )


def _check_keyword(value: Column, keyword: str, schema: Mapping) -> Column:
    """Return whether a value satisfies one keyword, or null if it doesn't apply to that type."""
    constraint = schema[keyword]
    json_text = to_json(value)

    def cast_if_type(json_type: str, spark_type: str) -> Column:
        return when(
            json_text.rlike(_TYPE_PATTERNS[json_type]), value.try_cast(spark_type)
        )

    fields = cast_if_type("object", "map<string,variant>")
    match keyword:
        case "type":
            type_names = [constraint] if isinstance(constraint, str) else constraint
            return json_text.rlike(
                "|".join(_TYPE_PATTERNS[name] for name in type_names)
            )
        case "enum":
            return json_text.isin(
                [to_json(parse_json(lit(json.dumps(option)))) for option in constraint]
            )
        case "required":
            return _all_of(map_contains_key(fields, name) for name in constraint)
        case "properties":
            return _all_of(
                fields[key].isNull() | conforms_to_schema(fields[key], constraint[key])
                for key in constraint
            )
        case "additionalProperties":
            declared_keys = list(schema.get("properties", ()))
            return forall(
                map_entries(fields),
                lambda entry: entry.key.isin(declared_keys)
                | conforms_to_schema(entry.value, constraint),
            )
        case "items":
            return forall(
                cast_if_type("array", "array<variant>"),
                lambda item: conforms_to_schema(item, constraint),
            )
        case "minimum":
            return cast_if_type("number", "double") >= constraint
        case "maximum":
            return cast_if_type("number", "double") <= constraint
        case "minLength":
            return length(cast_if_type("string", "string")) >= constraint
        case "maxLength":
            return length(cast_if_type("string", "string")) <= constraint
        case "pattern":
            return cast_if_type("string", "string").rlike(constraint)
    raise ValueError(f"the schema keyword {keyword} is not supported")


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))
