"""Tests for linking, ordering, validating and serialising tool calls. All chat turns are synthetic."""

from __future__ import annotations

import json
import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, parse_json

from carryover.llm import tool_chats
from carryover.llm.tool_chats import format_tool_chats
from carryover.llm.tool_schemas import conforms_to_schema
from carryover.runtime.settings import HOT_KEY_ROWS, overridden
from tests.llm.support import has_python_stage

TOOLS = {
    "add": {
        "type": "object",
        "required": ["a"],
        "properties": {"a": {"type": "integer"}},
    }
}


def call(call_id, *depends_on, name="add", arguments='{"a": 1}'):
    body = {
        "name": name,
        "id": call_id,
        "arguments": arguments,
        "depends_on": depends_on,
    }
    return "tool_call", json.dumps(body)


def result(call_id, content="ok"):
    return "tool", json.dumps({"id": call_id, "content": content})


def make_conversation_rows(conv_id, *messages):
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


def collect_formatted_chats(spark, rows, **options):
    messages_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    colliding_columns_df = messages_df.withColumns(
        dict.fromkeys(["place", "call", "part", "chat"], lit(0))
    )
    chats_df = format_tool_chats(colliding_columns_df, TOOLS, **options)
    assert not has_python_stage(chats_df)
    return chats_df.orderBy("conv_id", "part").collect()


def test_serialises_to_canonical_json(spark):
    raw_call = '{ "name": "add", "arguments": {"z": [1.50, {"y": null, "x": "é"}], "a": 2}, "id": "c" }'
    rows = make_conversation_rows(
        1, ("user", 'Say "2"'), result("c", {"sum": 2}), ("tool_call", raw_call)
    )
    assert tuple(*collect_formatted_chats(spark, rows)) == (
        *(1, 0, 3, 1, []),
        '[{"content":"Say \\"2\\"","role":"user"},'
        '{"arguments":{"a":2,"z":[1.5,{"x":"é","y":null}]},'
        '"id":"c","name":"add","role":"tool_call"},'
        '{"content":{"sum":2},"id":"c","role":"tool"}]',
    )


def test_shuffled_hot_key_conversation_is_sorted_topologically(spark):
    rng = random.Random(1)
    dependencies = {
        f"c{i}": [f"c{j}" for j in rng.sample(range(i // 3), min(2, i // 3))]
        for i in range(60)
    }
    messages = [
        m
        for c in dependencies
        for m in (call(c, *dependencies[c]), result(c), ("user", c))
    ]
    rng.shuffle(messages)
    with overridden(spark, {HOT_KEY_ROWS: 10}):
        parts = collect_formatted_chats(
            spark, make_conversation_rows(None, *messages), part_messages=50
        )
    assert [(row.n_messages, row.problems) for row in parts] == [(50, [])] * 3 + [
        (30, [])
    ]
    chat = [message for row in parts for message in json.loads(row.chat)]
    positions = {
        (message["role"], message.get("id")): i for i, message in enumerate(chat)
    }
    for child, parents in dependencies.items():
        assert positions["tool", child] == positions["tool_call", child] + 1
        assert all(
            positions["tool", parent] < positions["tool_call", child]
            for parent in parents
        )
    user_texts = [text for role, text in messages if role == "user"]
    assert [
        message["content"] for message in chat if message["role"] == "user"
    ] == user_texts


def test_long_out_of_order_dependency_chains_need_few_materializations(spark):
    ids = [f"c{i}" for i in range(500)]
    chain = [call(ids[0]), *map(call, ids[1:], ids)]
    orderings = [
        chain[::-1],
        chain[1:] + chain[:1],
        random.Random(2).sample(chain, len(chain)),
    ]
    cycle = [call("a", "c"), call("b", "a"), call("c", "b"), call("d", "c")]
    rows = [
        row
        for i, messages in enumerate([*orderings, cycle])
        for row in make_conversation_rows(i, *messages)
    ]
    with patch.object(
        tool_chats, "materialize", wraps=tool_chats.materialize
    ) as materialize_spy:
        *acyclic, cyclic = collect_formatted_chats(spark, rows, part_messages=len(ids))
    assert [[message["id"] for message in json.loads(row.chat)] for row in acyclic] == [
        ids
    ] * 3
    assert [row.problems for row in acyclic] == [["unanswered"]] * 3
    assert (cyclic.n_calls, cyclic.problems) == (4, ["dependency_cycle", "unanswered"])
    assert materialize_spy.call_count < 50


def test_reports_each_validation_error_without_dropping_messages(spark):
    cases = [
        ([], call("a"), result("a")),
        (
            ["dependency_cycle"],
            call("a", "b"),
            call("b", "a"),
            result("a"),
            result("b"),
        ),
        (["dependency_cycle"], call("a", "a"), result("a")),
        (["duplicate_id"], call("a"), result("a"), result("a", "again")),
        (["invalid_arguments"], call("a", arguments={"a": "1"}), result("a")),
        (["invalid_arguments"], call("a", arguments=None), result("a")),
        (["malformed"], ("tool_call", '{"id": '), ("tool", None), ("tool", "[]")),
        (["missing_dependency"], call("a", "gone"), result("a")),
        (["orphan_result"], result("a")),
        (["unanswered"], call("a")),
        (["unknown_tool"], call("a", name="other"), result("a")),
    ]
    rows = [
        row
        for i, (_, *messages) in enumerate(cases)
        for row in make_conversation_rows(i, *messages)
    ]
    actual = [
        (row.problems, len(json.loads(row.chat)))
        for row in collect_formatted_chats(spark, rows)
    ]
    assert actual == [(problems, len(messages)) for problems, *messages in cases]


def test_handles_nulls_ties_long_texts_and_duplicate_rows(spark):
    long_text = "x" * 1_000_000
    rows = [
        (1, None, "user", long_text),
        (1, 0, None, None),
        (1, 0, "user", ""),
        (1, 0, "user", ""),
    ]
    rows += [(1, 5, *call("a"))] * 2 + [(1, None, *result("a"))]
    (row,) = collect_formatted_chats(spark, rows)
    assert json.loads(row.chat) == [
        {},
        *[{"content": "", "role": "user"}] * 2,
        {"arguments": {"a": 1}, "id": "a", "name": "add", "role": "tool_call"},
        {"content": "ok", "id": "a", "role": "tool"},
        {"content": long_text, "role": "user"},
    ]
    assert collect_formatted_chats(spark, []) == []


@pytest.mark.parametrize(
    ("schema", "valid", "invalid"),
    [
        ({"type": ["integer", "null"]}, [1, -2.0, None], [1.5, "1", True]),
        ({"enum": ["é", {"b": 1, "a": 2}]}, ["é", {"a": 2, "b": 1}], ["e", None]),
        ({"minimum": 1, "maximum": 2}, [1, 2, "0"], [0.5, 3]),
        (
            {"minLength": 1, "maxLength": 2, "pattern": "^a"},
            ["a", "a😀", 100],
            ["", "abc", "b"],
        ),
        (
            {"items": {"items": {"type": "boolean"}}},
            [[], [[True]], 1],
            [[[0]], [[None]]],
        ),
        (
            {"properties": {"a": True}, "additionalProperties": False},
            [{"a": None}],
            [{"b": 1}],
        ),
        ({"properties": {"a": {"type": "string"}}}, [{}, {"a": ""}], [{"a": None}]),
    ],
)
def test_validates_json_schema_keywords(spark, schema, valid, invalid):
    values_df = spark.createDataFrame(
        [(json.dumps(value),) for value in valid + invalid], "v string"
    )
    actual = [
        row[0]
        for row in values_df.select(
            conforms_to_schema(parse_json("v"), schema)
        ).collect()
    ]
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_unsupported_schema_keyword_raises(spark):
    with pytest.raises(ValueError, match="oneOf"):
        conforms_to_schema(col("v"), {"oneOf": []})
