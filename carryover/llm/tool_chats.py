"""Format logged conversations with tool calls as canonical JSON.

Each message has a `conv_id`, `turn`, `role` and `text`. For the `tool_call` role, the text is JSON
with `id`, `name`, `arguments` and an optional `depends_on` list of call ids. For the `tool` role,
it is JSON with the call's `id` and the result's `content`. Logs are in arrival order, so results
are joined to their calls, and calls are topologically sorted by their dependencies. The
implementation uses only DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    parse_json,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from carryover.llm.tool_schemas import conforms_to_schema
from carryover.operators.frames import max_per_key, union_all
from carryover.operators.running import with_row_number
from carryover.operators.skew import find_hot_keys, skew_join
from carryover.runtime.scratch import materialize

CALL, RESULT = "tool_call", "tool"


def format_tool_chats(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping], part_messages: int = 256
) -> DataFrame:
    """Return each conversation as a JSON array in `chat`, with its counts and `problems`.

    `tool_schemas` maps each tool name to the JSON Schema of its arguments. Messages are ordered by
    turn, nulls last, except that a call follows its dependencies and a result directly follows its
    call. Ties are broken by role and a hash of the text. The JSON is compact, with sorted keys. A
    conversation longer than `part_messages` is split into multiple rows, numbered by `part`.

    Invalid messages are retained and list their `problems`: `malformed`, `unknown_tool`,
    `invalid_arguments`, `unanswered`, `orphan_result`, `missing_dependency`, `dependency_cycle`,
    or `duplicate_id` for every call or result after the first with the same id. Identical tool rows
    are deduplicated; other duplicates are preserved. A null role or text is omitted from its
    message, and rows with a null `conv_id` form one conversation. Other columns are ignored, and
    empty input produces no rows.
    """
    input_df = messages.select(
        "conv_id",
        "role",
        "text",
        struct(
            isnull("turn").alias("unnumbered"),
            "turn",
            "role",
            xxhash64("text").alias("hash"),
        ).alias("place"),
    )
    is_tool = coalesce(col("role").isin(CALL, RESULT), lit(False))
    non_tool_df = input_df.filter(~is_tool).select(
        "conv_id",
        "role",
        _build_sort_key(col("place"), lit(0), col("place"), lit(False)),
        array().cast("array<string>").alias("problems"),
        _to_json_object(content=col("text"), role=col("role")).alias("json"),
    )
    numbered_df = with_row_number(
        non_tool_df.unionByName(
            _link_tool_messages(input_df.filter(is_tool), tool_schemas)
        ),
        "position",
        per=["conv_id"],
        order=["order"],
        hot=find_hot_keys(input_df, ["conv_id"]),
    )
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    part = expr(f"int((position - 1) div {part_messages})")
    return numbered_df.groupBy("conv_id", part.alias("part")).agg(
        F.count("*").alias("n_messages"),
        count_if(col("role") == CALL).alias("n_calls"),
        array_sort(array_distinct(flatten(collect_list("problems")))).alias("problems"),
        concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("chat"),
    )


def _link_tool_messages(
    df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Join results to their calls and compute each message's `order`, `problems` and `json`."""
    events = materialize(_parse_tool_messages(df.distinct(), tool_schemas))
    is_call = col("role") == CALL

    def get_first_occurrences(role: str, output_col: str) -> DataFrame:
        role_events = events.filter((col("role") == role) & isnotnull("call.id"))
        return role_events.groupBy("call").agg(F.min("place").alias(output_col))

    calls = materialize(
        get_first_occurrences(CALL, "called").join(
            get_first_occurrences(RESULT, "answered").hint("shuffle_hash"),
            "call",
            "left",
        )
    )
    joined_df = skew_join(events, _sort_topologically(calls, events), ["call"], "left")

    is_well_formed = isnotnull("call.id")
    has_call = isnotnull("called")
    is_first = col("place").eqNullSafe(
        when(is_call, col("called")).otherwise(col("answered"))
    )
    problem_checks = {
        "dependency_cycle": is_call & is_first & col("in_cycle"),
        "duplicate_id": has_call & ~is_first,
        "invalid_arguments": is_call & is_well_formed & ~col("is_valid"),
        "malformed": ~is_well_formed,
        "missing_dependency": is_call & is_first & col("lacks_parent"),
        "orphan_result": is_well_formed & ~has_call,
        "unanswered": is_call & is_first & isnull("answered"),
        "unknown_tool": is_call & is_well_formed & isnull("is_valid"),
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in problem_checks.items()))
    )
    log_position = col("place")
    dependency_order = _build_sort_key(
        col("after"), col("depth"), col("called"), ~is_call
    )
    log_order = _build_sort_key(log_position, lit(0), log_position, lit(False))
    return joined_df.withColumn("problems", problems).select(
        "call.conv_id",
        "role",
        when(is_first, dependency_order).otherwise(log_order).alias("order"),
        "problems",
        _to_json_object(
            arguments=when(is_call & is_well_formed, parse_json("payload")),
            content=when(~is_call & is_well_formed, parse_json("payload")),
            depends_on=when(size("depends_on") > 0, col("depends_on")),
            id=col("call.id"),
            name=col("name"),
            problems=when(size("problems") > 0, col("problems")),
            raw=when(~is_well_formed, col("payload")),
            role=col("role"),
        ).alias("json"),
    )


def _parse_tool_messages(
    df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Parse tool messages. Malformed ones get a null id and their raw text as `payload`."""

    def get_field(name: str, data_type: str = "variant") -> Column:
        return try_variant_get("body", f"$.{name}", data_type)

    is_call = col("role") == CALL
    call_id = get_field("id", "string")
    # Arguments are often logged as a JSON-encoded string.
    is_string = schema_of_variant(get_field("arguments")) == "STRING"
    parsed_args = when(is_string, try_parse_json(get_field("arguments", "string")))
    value = when(is_call, coalesce(parsed_args, get_field("arguments"))).otherwise(
        get_field("content")
    )
    schema_checks = (
        when(col("name") == name, conforms_to_schema(col("value"), schema))
        for name, schema in tool_schemas.items()
    )
    parents = array_sort(
        array_distinct(array_compact(get_field("depends_on", "array<string>")))
    )
    return (
        df.withColumn("body", try_parse_json("text"))
        .withColumns(
            {"value": value, "name": when(is_call, get_field("name", "string"))}
        )
        .select(
            struct("conv_id", call_id.alias("id")).alias("call"),
            *("role", "place", "name"),
            when(is_call, parents).alias("depends_on"),
            when(call_id.isNull(), col("text"))
            .otherwise(to_json("value"))
            .alias("payload"),
            coalesce(*schema_checks, lit(None).cast("boolean")).alias("is_valid"),
        )
    )


def _sort_topologically(calls: DataFrame, events: DataFrame) -> DataFrame:
    """Assign each call a sort key (`after`, `depth`) greater than those of its dependencies.

    Each key starts at the call's log position, and each iteration raises it above any dependency
    that does not yet sort before it. An ordered log needs one iteration regardless of chain length.
    Each update tracks visited calls in `trail` and never revisits them, so it terminates on cycles.

    A long out-of-order chain would need one iteration per call, so pointer jumping propagates keys
    along whole chains after iterations 2, 4, 8 and so on. The interval grows so that updates around
    a cycle can terminate.
    """
    dependencies = events.select(
        "call", "place", explode("depends_on").alias("parent_id")
    )
    edges = materialize(
        skew_join(dependencies, calls, ["call"])
        .filter("place = called")
        .select(
            "call",
            "called",
            col("call").withField("id", col("parent_id")).alias("parent"),
        )
    )
    hot_keys = find_hot_keys(edges, ["parent"])
    sort_key = struct("after", "depth")

    def join_parent_keys(keys: DataFrame, how: str) -> DataFrame:
        parents = keys.selectExpr("call AS parent", "after", "depth", "trail")
        return skew_join(edges, parents, ["parent"], how, hot_keys)

    def with_current_key(df: DataFrame, updates: DataFrame) -> DataFrame:
        initial_key = struct(col("called").alias("after"), lit(0).alias("depth"))
        joined_df = df.join(
            updates.select("call", sort_key.alias("own")), "call", "left"
        )
        return joined_df.withColumn("own", coalesce("own", initial_key))

    def merge_max_keys(*dfs: DataFrame) -> DataFrame:
        return max_per_key(union_all(dfs), ["call"], ["after", "depth", "trail"])

    initial_keys = calls.selectExpr(
        "call", "called AS after", "0 AS depth", "array(call.id) AS trail"
    )
    frontier, updates = initial_keys, initial_keys.limit(0)
    for iteration in count(1):
        candidates = (
            with_current_key(
                join_parent_keys(frontier, "inner").filter("after >= called"), updates
            )
            .filter((sort_key >= col("own")) & ~array_contains("trail", col("call.id")))
            .selectExpr(
                "call",
                "after",
                "depth + 1 AS depth",
                "trail || array(call.id) AS trail",
            )
        )
        frontier = materialize(merge_max_keys(candidates))
        if frontier.isEmpty():
            break
        if iteration > 1 and iteration.bit_count() == 1:
            keys = materialize(merge_max_keys(initial_keys, updates, frontier))
            frontier = materialize(
                merge_max_keys(
                    frontier,
                    _propagate_keys_by_pointer_jumping(
                        keys, join_parent_keys(keys, "inner")
                    ),
                )
            )
        updates = materialize(merge_max_keys(updates, frontier))

    problem_flags = (
        with_current_key(
            join_parent_keys(merge_max_keys(initial_keys, updates), "left"), updates
        )
        .groupBy("call")
        .agg(
            bool_or(isnull("after")).alias("lacks_parent"),
            bool_or(sort_key >= col("own")).alias("in_cycle"),
        )
    )
    return (
        with_current_key(calls, updates)
        .join(problem_flags, "call", "left")
        .select("*", "own.*")
        .drop("own")
    )


def _propagate_keys_by_pointer_jumping(
    keys: DataFrame, parents: DataFrame
) -> DataFrame:
    """Propagate keys along each call's chain of latest dependencies and return those that increase.

    A call's `parent` is `hops` edges away, and each pass doubles that distance. If no call reaches
    the root of its chain in a pass, the remaining calls are in or downstream of a cycle and keep
    their keys.
    """
    sort_key = struct("after", "depth")
    pointers = parents.groupBy("call").agg(
        F.max(struct(sort_key, "parent")).parent.alias("parent")
    )
    initial_walk = struct(lit(1).alias("hops"), sort_key.alias("best"), "parent").alias(
        "walk"
    )
    walks = materialize(
        keys.join(pointers, "call", "left").select(
            "call", sort_key.alias("own"), initial_walk
        )
    )
    extended_walk = expr("""struct(
            walk.hops + above.hops AS hops,
            greatest(walk.best, struct(above.best.after, above.best.depth + walk.hops AS depth))
                AS best,
            above.parent
        ) AS walk""")
    is_active = isnotnull("walk.parent")
    prev_n_active = 0
    while (n_active := walks.filter(is_active).count()) not in (0, prev_n_active):
        active_walks = walks.filter(is_active).withColumn("parent", col("walk.parent"))
        parent_walks = walks.selectExpr("call AS parent", "walk AS above")
        joined_df = skew_join(
            active_walks,
            parent_walks,
            ["parent"],
            hot=find_hot_keys(active_walks, ["parent"], n_active),
        )
        walks = materialize(
            walks.filter(~is_active).union(
                joined_df.select("call", "own", extended_walk)
            )
        )
        prev_n_active = n_active
    updated_df = walks.filter(~is_active & (col("walk.best") > col("own")))
    return updated_df.selectExpr("call", "walk.best.*", "array(call.id) AS trail")


def _build_sort_key(
    after: Column, depth: Column, called: Column, is_result: Column
) -> Column:
    fields = {"after": after, "depth": depth, "called": called, "is_result": is_result}
    return struct(*(value.alias(name) for name, value in fields.items())).alias("order")


def _to_json_object(**fields: Column) -> Column:
    """Serialise the fields as a JSON object with sorted keys, omitting nulls."""
    sorted_struct = struct(*(fields[name].alias(name) for name in sorted(fields)))
    return to_json(sorted_struct, {"ignoreNullFields": "true"})
