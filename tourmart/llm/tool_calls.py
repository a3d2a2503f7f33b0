"""Formatting chats in which an assistant calls tools, with built-in functions only.

Results are logged as they arrive, and calls in whatever order the assistant wrote them. For
training, every call should follow those whose output it uses, and every result its call. A call
uses another's output by naming it in its arguments, as ``${call_id}``.

No step gathers a conversation in one task, so a conversation may have any length.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    unhex,
    when,
)

from tourmart.functions.json_values import is_json
from tourmart.llm.columns import let
from tourmart.llm.json_schema import conforms_to_schema
from tourmart.operators.joins import lookup_join
from tourmart.operators.ranking import with_row_number
from tourmart.operators.sizing import repartition_small_input
from tourmart.sources.scratch import materialize

TOOL_CALLS = "array<struct<id:string,name:string,arguments:string>>"

_REFERENCE_PATTERN = r"\$\{([\w.:-]+)\}"


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Put each conversation's messages in order, check them, and write each as canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls``, typed
    as ``TOOL_CALLS``, and ``tool_call_id``, by which a message of role ``tool`` answers a call of
    its conversation. ``tools`` gives the JSON Schema of each tool's arguments.

    The result has ``conv_id``, ``position`` (from 1), ``turn``, ``role``, ``json`` and
    ``problems``. The JSON has sorted keys, no spaces and no null fields outside the arguments.
    Arguments are embedded as values, or as a string if they are no JSON. No message is dropped for
    a problem:

    - ``unknown_tool``, ``malformed_arguments``, ``invalid_arguments``: a call fits no tool.
    - ``cyclic_calls``: calls of one message need each other. They go last, in the order given.
    - ``unresolved_reference``: a call needs one that neither this nor an earlier message makes.
    - ``reused_call_id``: several calls have one id. Results go with the first.
    - ``missing_result``, ``several_results``: a call has not exactly one answer.
    - ``orphan_result``: a result answers no call. It stays at its own turn.

    Repeated rows count once. Null turns go last, and equal turns in the order of a digest. Rows
    with a null ``conv_id`` are one conversation. A null call id matches nothing.
    """
    written = _parse_messages(messages, tools)
    parsed = materialize(written.drop("json").distinct(), "messages")
    made = parsed.select(
        "conversation", "slot", posexplode("calls").alias("step", "call")
    )
    answers = parsed.filter(col("role") == "tool").withColumnRenamed(
        "tool_call_id", "id"
    )

    uses = made.select(
        "conversation", "call.id", struct("slot", "step").alias("origin")
    )
    ids = (
        uses.unionByName(answers.select("conversation", "id"), allowMissingColumns=True)
        .filter(col("id").isNotNull())
        .groupBy("conversation", "id")
        .agg(
            F.min("origin").alias("origin"),
            count("origin").alias("n_calls"),
            count_if(col("origin").isNull()).alias("n_results"),
        )
    )
    ids = materialize(ids, "call-ids")

    def with_call(rows: DataFrame) -> DataFrame:
        return lookup_join(
            rows, ids.hint("shuffle_hash"), ["conversation", "id"], "left"
        )

    results = coalesce("n_results", lit(0))
    of_calls = with_call(made.select("conversation", "slot", "call.id")).select(
        "slot",
        explode(
            _failed_checks(
                reused_call_id=col("n_calls") > 1,
                missing_result=results == 0,
                several_results=results > 1,
            )
        ).alias("problem"),
    )
    of_references = (
        with_call(
            made.select("conversation", "slot", explode("call.needs").alias("id"))
        )
        .filter(col("origin").isNull() | (col("origin.slot") > col("slot")))
        .select("slot", lit("unresolved_reference"))
    )
    linking = (
        of_calls.union(of_references)
        .groupBy("slot")
        .agg(collect_set("problem").alias("linking"))
    )

    placed_answers = with_call(answers).withColumn(
        "problems",
        concat("problems", _failed_checks(orphan_result=col("origin").isNull())),
    )
    others = parsed.filter(~col("role").eqNullSafe("tool"))
    linked = (
        others.unionByName(placed_answers, allowMissingColumns=True)
        .join(linking, "slot", "left")
        .select(
            "conversation",
            coalesce("origin.slot", "slot").alias("anchor"),
            coalesce("origin.step", lit(-1)).alias("step"),
            "slot",
            "role",
            array_sort(concat("problems", coalesce("linking", array()))).alias(
                "problems"
            ),
        )
    )
    order = [col("anchor"), col("step"), col("slot")]
    placed = with_row_number(materialize(linked, "linked"), ["conversation"], order)
    # The texts take no part in the linking, and are shuffled only here.
    placed = placed.join(
        written.select("slot", "json").dropDuplicates(["slot"]), "slot"
    )
    position = col("place").alias("position")
    return placed.select(
        "conversation.conv_id", position, "slot.turn", "role", "json", "problems"
    )


def build_transcripts(linked: DataFrame, part_messages: int = 512) -> DataFrame:
    """Join the rows of ``link_tool_calls`` into one JSON array per ``conv_id`` and ``part``.

    A conversation continues in a new part, counted from 0, after every ``part_messages`` messages.
    ``problems`` unites those of the part's messages.
    """
    part = floor((col("position") - 1) / part_messages).alias("part")
    in_order = sort_array(collect_list(struct("position", "json")))["json"]
    return linked.groupBy("conv_id", part).agg(
        concat(lit("["), array_join(in_order, ","), lit("]")).alias("json"),
        array_sort(array_distinct(flatten(collect_set("problems")))).alias("problems"),
    )


def _failed_checks(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(holds, name) for name, holds in conditions.items()))
    )


def _parse_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """All that can be said of a message alone. ``slot`` identifies it and sorts it by turn."""
    given = {column.lower() for column in messages.columns}
    optional = {"tool_calls": TOOL_CALLS, "tool_call_id": "string"}
    absent = {
        name: lit(None).cast(kind)
        for name, kind in optional.items()
        if name not in given
    }
    rows = messages.withColumns(absent).select(
        "conv_id", "turn", "role", "text", *optional
    )

    def read(call: Column) -> Column:
        text = call["arguments"]
        needs = regexp_extract_all(coalesce(text, lit("")), lit(_REFERENCE_PATTERN))
        return struct(
            call["id"].alias("id"),
            call["name"].alias("name"),
            text.alias("text"),
            when(is_json(text), try_parse_json(text)).alias("value"),
            array_distinct(needs).alias("needs"),
        )

    def written(call: Column) -> Column:
        arguments = coalesce(call["value"], call["text"].cast("variant"))
        return struct(
            arguments.alias("arguments"),
            call["id"].alias("id"),
            call["name"].alias("name"),
        )

    def fault(call: Column) -> Column:
        found = when(
            ~coalesce(call["name"].isin(list(tools)), lit(False)), "unknown_tool"
        )
        found = found.when(call["value"].isNull(), "malformed_arguments")
        for name, schema in tools.items():
            found = found.when(
                (call["name"] == name) & ~conforms_to_schema(call["value"], schema),
                "invalid_arguments",
            )
        return found

    digest = unhex(md5(to_json(struct(*rows.columns))))
    slot = struct(col("turn").isNull().alias("is_last"), "turn", digest.alias("digest"))
    listed = coalesce("tool_calls", array())
    rows = repartition_small_input(rows).select(
        "*",
        slot.alias("slot"),
        let(transform(listed, read), _sort_topologically).alias("sorted"),
    )
    calls = concat("sorted.placed", "sorted.waiting")
    message = struct(
        col("text").alias("content"),
        "role",
        "tool_call_id",
        when(size(calls) > 0, transform(calls, written)).alias("tool_calls"),
    )
    faults = array_distinct(array_compact(transform(calls, fault)))
    return rows.select(
        struct("conv_id").alias("conversation"),
        "slot",
        "role",
        "tool_call_id",
        transform(calls, lambda call: call.dropFields("name", "text", "value")).alias(
            "calls"
        ),
        to_json(message, {"ignoreNullFields": "true"}).alias("json"),
        concat(faults, _failed_checks(cyclic_calls=size("sorted.waiting") > 0)).alias(
            "problems"
        ),
    )


def _sort_topologically(calls: Column) -> Column:
    """Kahn's algorithm on one message's calls: those ``placed``, and those left ``waiting``."""

    def release(state: Column, _: Column) -> Column:
        def split(blocking: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return arrays_overlap(call["needs"], blocking)

            ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            return struct(
                concat(state["placed"], ready).alias("placed"),
                F.filter(state["waiting"], is_blocked).alias("waiting"),
            )

        return let(array_compact(state["waiting"]["id"]), split)

    start = struct(F.slice(calls, 1, 0).alias("placed"), calls.alias("waiting"))
    return aggregate(calls, start, release)
