"""Convert conversation logs with tool calls into canonical training transcripts.

Logs record tool results in arrival order. This module hash-joins calls and results on the call ID and sorts messages
into dependency order: each call follows the calls whose results it references, and results immediately follow the
message that requested them.

A conversation is never collected into a single task. A call can only reference results from its own message or
earlier ones, so the topological sort runs within each message, and a join validates cross-message references.
"""

import heapq
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from seasonlake.cluster import checkpoint, save_with_metrics
from seasonlake.llm import json_values
from seasonlake.llm.arrays import sliced_udf
from seasonlake.llm.inputs import text_or_empty
from seasonlake.operators.ordered import OrderedGroups

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"
_PREPARED_SCHEMA = "struct<json: string, calls: array<struct<id: string, uses: array<string>>>, problems: array<string>>"


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Match tool calls to their results, validate them, and order the messages in each conversation.

    ``messages`` requires ``conv_id``, ``turn``, ``role`` and ``text``. Optional columns are ``tool_calls`` (see
    ``TOOL_CALLS_SCHEMA``) and, for the ``tool`` role, ``tool_call_id``. ``tools`` maps each tool name to the JSON
    Schema of its arguments.

    Returns one row per message with ``conv_id``, ``position`` (zero-based within the conversation), ``turn``,
    ``role``, ``json`` and ``problems``.

    Invalid messages are retained and flagged in ``problems``: ``malformed_arguments`` (kept as a string),
    ``invalid_arguments`` with the JSON path, ``unknown_tool``, ``circular_reference``, ``unresolved_reference``,
    ``duplicate_call_id``, ``unanswered_call``, ``orphan_result`` and ``duplicate_result``. If several calls or results
    share an ID, only the first is matched. Null IDs never match, and orphan results are not reordered.

    Null text becomes an empty string, null arguments become ``{}``, null roles are preserved, null turns sort last,
    and rows with a null ``conv_id`` form one conversation. Rows are deduplicated, and ties within a turn are broken
    by a content hash. Extra columns are ignored, and empty input produces an empty result.
    """
    prepared = checkpoint(_prepare_messages(messages, tools))
    calls = prepared.select(
        "conversation", "place", F.posexplode("calls").alias("step", "call")
    ).select("conversation", "place", (F.col("step") + 1).alias("step"), "call.*")
    results = prepared.where("role = 'tool'").selectExpr(
        "conversation", "place", "tool_call_id AS id"
    )
    join_keys = ["conversation", "id"]
    first_calls = calls.groupBy(*join_keys).agg(
        F.min(F.struct("place", "step")).alias("call")
    )
    first_results = results.groupBy(*join_keys).agg(F.min("place").alias("result"))
    links = checkpoint(
        first_calls.join(first_results.hint("shuffle_hash"), join_keys, "left")
    ).hint("shuffle_hash")

    result_checks = results.join(links, join_keys, "left").select(
        *_problem_columns(
            orphan_result="call IS NULL", duplicate_result="place <> result"
        ),
        F.expr("IF(place = result, call, NULL) AS follows"),
    )
    call_checks = calls.join(links, join_keys, "left").select(
        *_problem_columns(
            duplicate_call_id="call <> struct(place, step)",
            unanswered_call="result IS NULL",
        )
    )
    ref_checks = (
        calls.withColumn("id", F.explode("uses"))
        .join(links, join_keys, "left")
        .select(
            *_problem_columns(
                unresolved_reference="result IS NULL OR call.place > place"
            )
        )
    )
    message_checks = (
        result_checks.unionByName(
            call_checks.union(ref_checks).where("problem IS NOT NULL"),
            allowMissingColumns=True,
        )
        .groupBy("conversation", "place")
        .agg(F.collect_set("problem").alias("found"), F.max("follows").alias("follows"))
    )
    materialised = save_with_metrics(
        prepared.join(message_checks, ["conversation", "place"], "left").selectExpr(
            "conversation",
            "nvl(follows, struct(place, 0 AS step)) AS slot",
            "conv_id",
            "turn",
            "role",
            "json",
            "sort_array(concat(problems, nvl(found, array()))) AS problems",
        )
    )
    ordered_groups = OrderedGroups.of(
        materialised.rows, ["conversation"], ["slot"], row_count=materialised.count
    )
    numbered = ordered_groups.with_sums(F.lit(1), before="position")
    return numbered.select("conv_id", "position", "turn", "role", "json", "problems")


def build_transcripts(
    linked_messages: DataFrame, max_messages: int = 1024
) -> DataFrame:
    """Aggregate linked messages into canonical JSON transcripts.

    Returns ``conv_id``, ``part``, ``n_messages``, the distinct ``problems`` and ``json``. Conversations longer than
    ``max_messages`` are split into multiple parts.
    """
    messages_json = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "json")))["json"], ","
    )
    return linked_messages.groupBy(
        "conv_id", F.expr(f"position DIV {int(max_messages)} AS part")
    ).agg(
        F.count("*").alias("n_messages"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems")))).alias(
            "problems"
        ),
        F.concat(F.lit('{"messages":['), messages_json, F.lit("]}")).alias("json"),
    )


def topological_order(dependencies: Sequence[set[int]]) -> tuple[list[int], list[int]]:
    """Return the topological order (Kahn's algorithm, lowest index first) and the nodes blocked by a cycle."""
    dependents = defaultdict(list)
    in_degrees = [len(predecessors) for predecessors in dependencies]
    for node, predecessors in enumerate(dependencies):
        for predecessor in predecessors:
            dependents[predecessor].append(node)
    order = []
    ready = [node for node, degree in enumerate(in_degrees) if not degree]
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degrees[node] -= 1
            if not in_degrees[node]:
                heapq.heappush(ready, node)
    return order, [node for node, degree in enumerate(in_degrees) if degree]


def _problem_columns(**conditions: str) -> tuple[str, str, Column]:
    """Return the message key columns and a ``problem`` column naming the first matching condition."""
    problem = F.coalesce(
        *(F.when(F.expr(condition), name) for name, condition in conditions.items())
    )
    return "conversation", "place", problem.alias("problem")


def _prepare_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Validate and serialise each message, add the ``place`` sort key, and deduplicate."""
    for schema in tools.values():
        json_values.check_schema(schema)
    optional_cols = {"tool_calls": TOOL_CALLS_SCHEMA, "tool_call_id": "string"}
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in optional_cols.items()
        if name not in messages.columns
    }
    normalised = messages.withColumns(missing_cols).select(
        "conv_id",
        "turn",
        F.make_valid_utf8("role").alias("role"),
        text_or_empty().alias("text"),
        "tool_calls",
        F.make_valid_utf8(F.col("tool_call_id").cast("string")).alias("tool_call_id"),
    )
    calls_col = F.transform(
        "tool_calls",
        lambda call: F.struct(
            *(
                F.make_valid_utf8(call[name]).alias(name)
                for name in ("id", "name", "arguments")
            )
        ),
    )
    serialise = partial(
        _serialise_batch, dict(tools), to_arrow_type(DataType.fromDDL(_PREPARED_SCHEMA))
    )
    prepared_col = sliced_udf(messages.sparkSession, serialise, _PREPARED_SCHEMA)(
        "text", "role", calls_col, "tool_call_id"
    )
    return (
        normalised.withColumn("prepared", prepared_col)
        .select("conv_id", "turn", "role", "tool_call_id", "prepared.*")
        .withColumn("conversation", F.to_json(F.struct("conv_id")))
        .withColumn(
            "place",
            F.expr(
                "struct(turn IS NULL AS unnumbered, nvl(turn, 0) AS turn, xxhash64(json) AS tie)"
            ),
        )
        .dropDuplicates(["conversation", "place"])
    )


def _serialise_batch(
    tools: Mapping[str, Mapping], result_type: pa.DataType, *columns: pa.Array
) -> pa.Array:
    return pa.array(
        [
            _serialise_message(tools, *row)
            for row in zip(*(column.to_pylist() for column in columns))
        ],
        result_type,
    )


def _serialise_message(
    tools: Mapping[str, Mapping],
    text: str,
    role: str | None,
    calls: list | None,
    call_id: str | None,
):
    """Return a message's canonical JSON, its sorted calls with their cross-message references, and its problems."""
    message, calls, problems, references = (
        {"role": role, "content": text},
        calls or [],
        set(),
        [],
    )
    for call in calls:
        if call["name"] not in tools:
            problems.add("unknown_tool")
        try:
            call["arguments"] = json_values.parse(
                "{}" if call["arguments"] is None else call["arguments"]
            )
        except ValueError:
            problems.add("malformed_arguments")
        else:
            violations = json_values.find_violations(
                call["arguments"], tools.get(call["name"], True)
            )
            problems.update(
                f"invalid_arguments {violation}" for violation in violations
            )
        references.append(json_values.find_references(call["arguments"]))

    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    order, blocked = topological_order(
        [
            {index_by_id[ref] for ref in refs if ref in index_by_id}
            for refs in references
        ]
    )
    if blocked:
        problems.add("circular_reference")
    if calls:
        message["tool_calls"] = [calls[index] for index in order + blocked]
    if role == "tool":
        message["tool_call_id"] = call_id
    sorted_calls = [
        (calls[index]["id"], sorted(references[index] - index_by_id.keys()))
        for index in order + blocked
    ]
    return json_values.canonical(message), sorted_calls, sorted(problems)
