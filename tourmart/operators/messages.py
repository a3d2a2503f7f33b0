"""Parse raw message bytes into typed change records.

All transformations are row-level, need no shuffle, and support both batch and streaming input.
Invalid messages are tagged with a rejection reason and never fail the job.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    lit,
    lower,
    map_keys,
    size,
    transform,
    try_validate_utf8,
    when,
)

from tourmart.functions import json_values
from tourmart.functions.documents import drop_null_fields
from tourmart.operators.conform import conform_to_schema
from tourmart.operators.reshape import computed_once
from tourmart.operators.sizing import repartition_small_input
from tourmart.routes import ROUTES, Cleaner, Route

# Producers JSON-encode some bodies multiple times. Bodies needing more parses are rejected.
MAX_PARSES = 5


def filter_by_queues(messages: DataFrame, *queues: str) -> DataFrame:
    """Return the messages whose queue name exactly matches one of ``queues``."""
    return messages.filter(col("queue").isin(*queues))


def lookup_route_value(
    routes: Sequence[Route], value_fn: Callable[[Route], Column]
) -> Column:
    """Return ``value_fn(route)`` for each message's route, or null if its queue has no route."""
    return coalesce(
        *(when(col("queue") == route.queue, value_fn(route)) for route in routes)
    )


def destination(routes: Sequence[Route] = ROUTES) -> Column:
    """Return the target table name for each message, or null if its queue has no route."""
    return lookup_route_value(routes, lambda route: lit(route.table))


def body_text() -> Column:
    """Return the message body as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("body").cast("string"))


def unwrap_json_layers(messages: DataFrame) -> DataFrame:
    """Add the innermost JSON ``text`` and ``layers``, the parse count including the final parse.

    ``text`` is null if the body is not valid UTF-8 or one of its string layers is malformed.
    """
    df = repartition_small_input(messages).withColumns(
        {"text": body_text(), "layers": lit(1)}
    )
    for _ in range(MAX_PARSES - 1):
        df = df.withColumns(_unwrap_one_layer())
    return computed_once(df, "text", "layers")


def decode(messages: DataFrame) -> DataFrame:
    """Parse message bodies, adding ``status`` and, when it is ``ok``, ``document`` and ``layers``.

    Error statuses are ``invalid_utf8``, ``invalid_json`` and ``not_object``. Top-level keys that
    differ only in case make a body invalid, since they would map to the same column.
    ``long_numbers`` preserves the exact digits of values that lose precision in the document.
    """
    parsed_cols = {name: col(name) for name in ("layers", "document")}
    parsed_cols["long_numbers"] = _long_numbers()
    ok_cols = {
        name: when(col("status") == "ok", value) for name, value in parsed_cols.items()
    }
    return (
        unwrap_json_layers(messages)
        .withColumn("document", json_values.parse_object(col("text")))
        .withColumn("status", _decode_status())
        .withColumns(ok_cols)
        .drop("text")
        .transform(computed_once, "status", "layers", "document")
    )


def documents(messages: DataFrame, *cleaners: Cleaner) -> DataFrame:
    """Return successfully decoded messages, with ``cleaners`` applied to ``document`` in order."""
    decoded = decode(messages).filter(col("status") == "ok")
    for cleaner in cleaners:
        decoded = decoded.withColumn("document", cleaner(col("document")))
    return computed_once(decoded, "document")


def clean_messages(decoded: DataFrame, routes: Sequence[Route] = ROUTES) -> DataFrame:
    """Apply each route's cleaners to the ``document`` of its messages, then drop null fields."""
    for step in _cleaning_steps(tuple(routes)):
        decoded = decoded.withColumn("document", step)
    return computed_once(decoded, "document")


def validate_messages(
    messages: DataFrame, routes: Sequence[Route] = ROUTES
) -> DataFrame:
    """Decode and clean messages, and conform them to their target table's schema.

    Adds ``reason``, which is null for a valid message. Otherwise it is the first match among
    ``unknown_queue``, an error status from ``decode``, ``non_scalar``, ``unknown_column`` and
    ``bad_type``. Valid messages also get these columns:

    - a struct of typed values, named after the target table;
    - ``supplied``: the number of fields left after cleaning;
    - ``key_name``: the first key column among those fields, in document order.
    """
    reason = (
        when(destination(routes).isNull(), "unknown_queue")
        .when(col("status") != "ok", col("status"))
        .otherwise(col("misfit"))
    )
    added_cols = ["reason", "supplied", "key_name", *(route.table for route in routes)]
    conformed = conform_to_schema(
        clean_messages(decode(messages), routes), routes
    ).withColumn("reason", reason)
    return computed_once(conformed.select(*messages.columns, *added_cols), *added_cols)


def to_changes(validated: DataFrame, route: Route) -> DataFrame:
    """Return a route's valid messages as ``seq``, ``key_name`` and its table's typed columns."""
    accepted = filter_by_queues(validated, route.queue).filter(col("reason").isNull())
    return accepted.select("seq", "key_name", f"{route.table}.*")


def to_rejects(validated: DataFrame) -> DataFrame:
    """Return rejected messages with their original bodies so that they can be replayed."""
    return validated.filter(col("reason").isNotNull()).select(
        "seq", "queue", "body", "reason"
    )


# Cache these expressions: they take many JVM calls to build and are needed for every micro-batch.
@lru_cache
def _unwrap_one_layer() -> dict[str, Column]:
    text = col("text")
    is_quoted = json_values.is_quoted(text)
    return {
        "text": when(is_quoted, json_values.unquote(text)).otherwise(text),
        "layers": col("layers") + is_quoted.cast("int"),
    }


@lru_cache
def _long_numbers() -> Column:
    return json_values.long_numbers(col("text"))


@lru_cache
def _decode_status() -> Column:
    document = col("document")
    distinct_keys = array_distinct(
        transform(map_keys(document), lambda key: lower(key))
    )
    return (
        when(array_size(distinct_keys) == size(document), "ok")
        .when(body_text().isNull(), "invalid_utf8")
        .when(document.isNull() & json_values.is_json(col("text")), "not_object")
        .otherwise("invalid_json")
    )


@lru_cache
def _cleaning_steps(routes: tuple[Route, ...]) -> list[Column]:
    document = col("document")
    queues_by_cleaners = defaultdict(list)
    for route in routes:
        queues_by_cleaners[route.cleaners].append(route.queue)
    steps = [
        when(col("queue").isin(queues), cleaner(document)).otherwise(document)
        for cleaners, queues in queues_by_cleaners.items()
        for cleaner in cleaners
    ]
    return [*steps, drop_null_fields(document)]
