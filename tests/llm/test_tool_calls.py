"""All conversations in these tests are synthetic."""

import json

import pytest
from pyspark.sql.functions import parse_json

from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df
from tourmart.llm.json_schema import conforms_to_schema
from tourmart.llm.tool_calls import TOOL_CALLS, link_tool_calls, build_transcripts

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES_SCHEMA = f"{TURNS_SCHEMA}, tool_calls {TOOL_CALLS}, tool_call_id string"
TOOLS = {"look": {"type": "object", "required": ["q"]}}


def make_tool_call_row(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_result_row(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"result {call_id}", None, call_id


def look(call_id, query="x"):
    return call_id, "look", json.dumps({"q": query})


def linked(spark, rows):
    result = link_tool_calls(
        with_conflicting_columns(make_df(spark, MESSAGES_SCHEMA, rows)), TOOLS
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    return result


def test_orders_calls_by_dependency_and_results_after_calls(spark, either_size):
    unnormalized_call = (
        "a",
        "look",
        ' { "z": [1, {"b": null, "a": 2.5}], "q": "\\u00e9\\n" } ',
    )
    rows = [
        make_tool_result_row(1, 0, "c"),
        (1, 1, "user", 'Say "é"'),
        make_tool_call_row(
            1, 2, look("c", "${b} ${a}"), look("b", "${a}"), unnormalized_call
        ),
        make_tool_call_row(1, 3, look("d", "${c}")),
        *(
            make_tool_result_row(1, turn, call_id)
            for turn, call_id in ((4, "d"), (5, "b"), (6, "a"))
        ),
    ]

    def make_call(call_id, arguments):
        return {"id": call_id, "name": "look", "arguments": arguments}

    def make_result(call_id):
        return {"role": "tool", "content": f"result {call_id}", "tool_call_id": call_id}

    first_calls = [
        make_call("a", json.loads(unnormalized_call[2])),
        make_call("b", {"q": "${a}"}),
        make_call("c", {"q": "${b} ${a}"}),
    ]
    expected = [
        {"role": "user", "content": 'Say "é"'},
        {"role": "assistant", "tool_calls": first_calls},
        *map(make_result, "abc"),
        {"role": "assistant", "tool_calls": [make_call("d", {"q": "${c}"})]},
        make_result("d"),
    ]
    parts = (
        build_transcripts(linked(spark, rows), part_messages=4)
        .orderBy("part")
        .collect()
    )
    assert [(part.json, part.problems) for part in parts] == [
        (
            json.dumps(part, sort_keys=True, separators=(",", ":"), ensure_ascii=False),
            [],
        )
        for part in (expected[:4], expected[4:])
    ]


def test_reports_each_validation_error_without_dropping_messages(spark):
    invalid_calls = {
        "unknown_tool": ("a", None, "{}"),
        "malformed_arguments": ("a", "look", '{"q": 1} and more'),
        "invalid_arguments": ("a", "look", "{}"),
        "cyclic_calls": look("a", "${a}"),
        "unresolved_reference": look("a", "${nowhere}"),
    }
    rows = [
        row
        for n, call in enumerate(invalid_calls.values())
        for row in (make_tool_call_row(n, 0, call), make_tool_result_row(n, 1, "a"))
    ]
    rows += [
        make_tool_call_row(5, 0, look("a")),
        make_tool_call_row(5, 1, look("a")),
        make_tool_result_row(5, 2, "a"),
    ]
    rows += [make_tool_call_row(6, 0, look("a"), look(None))]
    rows += [
        make_tool_call_row(7, 0, look("a")),
        make_tool_result_row(7, 1, "a"),
        make_tool_result_row(7, 2, "a"),
    ]
    rows += [make_tool_result_row(8, 0, "a"), make_tool_result_row(8, 1, None)]
    rows += [
        make_tool_call_row(9, 0, look("a", "${b}")),
        make_tool_call_row(9, 1, look("b")),
        make_tool_result_row(9, 2, "a"),
        make_tool_result_row(9, 3, "b"),
    ]
    error_codes = [
        *invalid_calls,
        "reused_call_id",
        "missing_result",
        "several_results",
        "orphan_result",
    ]
    transcripts = build_transcripts(linked(spark, rows)).orderBy("conv_id").collect()
    assert [transcript.problems for transcript in transcripts] == [
        [code] for code in [*error_codes, "unresolved_reference"]
    ]
    assert sum(len(json.loads(transcript.json)) for transcript in transcripts) == len(
        rows
    )
    assert (
        json.loads(transcripts[1].json)[0]["tool_calls"][0]["arguments"]
        == '{"q": 1} and more'
    )


def test_edge_case_rows_without_tool_columns(spark):
    rows = [
        (None, None, None, None),
        (None, 3, "user", ""),
        (None, 3, "user", "x" * 10**6),
    ] * 2
    result = (
        link_tool_calls(make_df(spark, TURNS_SCHEMA, rows), {})
        .orderBy("position")
        .collect()
    )
    assert [(row.position, row.turn) for row in result] == [(1, 3), (2, 3), (3, None)]
    assert {json.loads(row.json).get("content") for row in result} == {
        row[3] for row in rows
    }
    assert linked(spark, []).isEmpty()


def test_json_schema_validation(spark):
    schema = {
        "type": "object",
        "properties": {
            "n": {"type": "integer", "minimum": 1, "maximum": 5},
            "s": {"type": ["string", "null"], "maxLength": 2, "pattern": "^a"},
            "e": {"enum": ["é", 1, None]},
            "l": {
                "minItems": 1,
                "items": {"properties": {"b": {"type": "boolean"}}, "required": ["b"]},
            },
        },
        "additionalProperties": False,
    }
    valid = [
        {},
        {"n": 5.0},
        {"s": None},
        {"s": "aé"},
        {"e": "é"},
        {"e": None},
        {"l": [{"b": True}, 3]},
    ]
    invalid = [
        [],
        None,
        {"n": 1.5},
        {"n": "1"},
        {"n": True},
        {"n": 6},
        {"s": "b"},
        {"s": "abc"},
        {"s": 1},
    ]
    invalid += [{"e": "1"}, {"l": []}, {"l": [{}]}, {"l": [{"b": 1}]}, {"N": 1}]
    json_df = make_df(
        spark, "json string", [(json.dumps(value),) for value in valid + invalid]
    )
    results = dict(
        json_df.select("json", conforms_to_schema(parse_json("json"), schema)).collect()
    )
    assert results == {json.dumps(v): False for v in invalid} | {
        json.dumps(v): True for v in valid
    }
    with pytest.raises(ValueError, match="oneOf"):
        conforms_to_schema(parse_json("json"), {"oneOf": []})
