"""Tests for chat transcripts and tool call validation. All conversations and tools are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from seasonlake.llm import chat, json_values
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import with_conflicting_columns

SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {chat.TOOL_CALLS_SCHEMA}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {
            "a": {"type": "integer", "minimum": 0},
            "b": {"type": ["number", "null"]},
        },
        "required": ["a"],
        "additionalProperties": False,
    },
    "any": {},
}


def tool_call_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def tool_result_turn(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def uses(call_id):
    return json.dumps({"a": {"$result": call_id}})


def linked(spark, rows):
    return chat.link_tool_calls(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA).coalesce(2)), TOOLS
    )


def test_orders_calls_by_dependency_and_results_after_their_calls(spark):
    rows = [
        (1, 0, "user", 'Sum "é"?\n', None, None),
        tool_result_turn(1, 1, "second", "7"),
        tool_call_turn(
            1,
            2,
            ("second", "add", uses("first")),
            ("first", "add", '{ "b": 2.0, "a": 1e1 }'),
        ),
        (1, 3, "assistant", "Seven.", [], None),
        tool_result_turn(1, 4, "first", "12"),
    ]
    expected = (
        '{"messages":[{"content":"Sum \\"é\\"?\\n","role":"user"},'
        '{"content":"","role":"assistant","tool_calls":[{"arguments":{"a":10,"b":2},"id":"first","name":"add"},'
        '{"arguments":{"a":{"$result":"first"}},"id":"second","name":"add"}]},'
        '{"content":"12","role":"tool","tool_call_id":"first"},{"content":"7","role":"tool","tool_call_id":"second"},'
        '{"content":"Seven.","role":"assistant"}]}'
    )
    assert_rows_equal(
        chat.build_transcripts(linked(spark, rows * 2)), [(1, 0, 5, [], expected)]
    )


def test_reports_validation_problems_per_message(spark):
    cases = [
        (
            tool_call_turn(1, 0, ("x", "add", '{"a": -1}')),
            ["invalid_arguments $.a: minimum"],
        ),
        (tool_result_turn(1, 1, "x"), []),
        (tool_result_turn(1, 2, "x"), ["duplicate_result"]),
        (tool_call_turn(1, 3, ("x", "any", "{}")), ["duplicate_call_id"]),
        (tool_result_turn(2, 0, "x"), ["orphan_result"]),
        (
            tool_call_turn(3, 0, ("x", "nope", '{"a":')),
            ["malformed_arguments", "unanswered_call", "unknown_tool"],
        ),
        (
            tool_call_turn(4, 0, ("x", "any", uses("y")), ("y", "any", uses("x"))),
            ["circular_reference", "unanswered_call"],
        ),
        (
            tool_call_turn(5, 0, ("x", "any", uses("later"))),
            ["unanswered_call", "unresolved_reference"],
        ),
        (tool_call_turn(5, 1, ("later", "any", None)), []),
        (tool_result_turn(5, 2, "later"), []),
        (tool_call_turn(6, 0, None), ["unanswered_call", "unknown_tool"]),
        (tool_result_turn(6, 1, None), ["orphan_result"]),
    ]
    actual = linked(spark, [row for row, _ in cases]).select(
        "conv_id", "position", "problems"
    )
    assert_rows_equal(actual, [(row[0], row[1], problems) for row, problems in cases])


def test_orders_plain_conversations_with_nulls_ties_and_long_texts(spark):
    rows = [
        (None, None, None, None),
        (None, 5, "user", "x" * 10**6),
        (1, 0, "user", "a"),
        (1, 0, "user", ""),
    ]
    messages = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    actual = chat.link_tool_calls(messages, {})
    assert_rows_equal(
        actual.select("conv_id", "position", "turn"),
        [(None, 0, 5), (None, 1, None), (1, 0, 0), (1, 1, 0)],
    )
    assert_rows_equal(
        actual.filter("turn IS NULL").select("json"), [('{"content":"","role":null}',)]
    )


def test_splits_large_conversation_into_ordered_parts(spark, as_if_huge):
    rows = [
        tool_call_turn(
            1, turn, (f"c{turn}", "any", uses(f"c{turn - 1}") if turn else "{}")
        )
        for turn in range(100)
    ]
    rows += [
        tool_result_turn(1, 1000 - turn, f"c{turn}", str(turn)) for turn in range(100)
    ]
    parts = sorted(
        rows_of(chat.build_transcripts(linked(spark, rows), max_messages=64))
    )
    assert [part[1:4] for part in parts] == [
        (0, 64, []),
        (1, 64, []),
        (2, 64, []),
        (3, 8, []),
    ]
    contents = [
        message["content"]
        for part in parts
        for message in json.loads(part[-1])["messages"]
    ]
    assert contents == [content for turn in range(100) for content in ("", str(turn))]


def test_empty_input_returns_no_rows(spark):
    assert chat.build_transcripts(linked(spark, [])).isEmpty()


@given(st.lists(st.sets(st.integers(0, 7), max_size=2), min_size=8, max_size=8))
def test_topological_order_respects_dependencies_and_excludes_only_nodes_blocked_by_cycles(
    dependencies,
):
    order, blocked = chat.topological_order(dependencies)
    assert sorted(order + blocked) == list(range(8))
    assert all(
        dependencies[node] <= set(order[:position])
        for position, node in enumerate(order)
    )
    assert all(dependencies[node] & set(blocked) for node in blocked)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "{'a': 1}",
        '{"a":1,"a":2}',
        "NaN",
        "1e999",
        '"\\ud800"',
        "[" * 10**5 + "]" * 10**5,
    ],
    ids=len,
)
def test_parse_rejects_text_without_canonical_json_form(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


@pytest.mark.parametrize(
    ("value", "schema", "faults"),
    [
        ({"a": 1, "b": None}, TOOLS["add"], []),
        ({"a": True, "c": 1}, TOOLS["add"], ["$.a: type", "$.c: not allowed"]),
        ({}, TOOLS["add"], ["$: required"]),
        (
            [1, "ab"],
            {"items": {"type": "string", "maxLength": 1}},
            ["$[0]: type", "$[1]: maxLength"],
        ),
        (True, {"enum": [1.0]}, ["$: enum"]),
        (1, {"enum": [1.0]}, []),
    ],
)
def test_violations_include_json_path_and_schema_keyword(value, schema, faults):
    assert list(json_values.find_violations(value, schema)) == faults


def test_check_schema_rejects_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        json_values.check_schema({"properties": {"a": {"oneOf": []}}})
