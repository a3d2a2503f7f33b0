"""Merge a batch of raw messages into the stored tables. Shared by batch and streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, explode, lit, when

from tourmart.operators.messages import to_changes, to_rejects, validate_messages
from tourmart.operators.reshape import union_with_label, union_all
from tourmart.operators.upsert import Upserted, outcome, upsert_mixed_keys
from tourmart.routes import ROUTES, Route
from tourmart.session import map_concurrently
from tourmart.sources.outputs import OutputFolder
from tourmart.sources.scratch import materialize, scratch_scope
from tourmart.sources.tables import empty_table


@dataclass(frozen=True)
class IngestResult:
    """The updated ``tables``, the rejected messages, and message counts by queue and outcome."""

    tables: dict[str, DataFrame]
    rejects: DataFrame
    audit: DataFrame


def ingest(
    messages: DataFrame,
    stored_tables: Mapping[str, DataFrame],
    routes: Sequence[Route] = ROUTES,
) -> IngestResult:
    """Apply messages to ``stored_tables`` in ``seq`` order, treating missing tables as empty.

    Messages may set any column of their target table, even one that the route does not declare.
    """
    routes = [
        r.fitted_to(stored_tables[r.table].schema) if r.table in stored_tables else r
        for r in routes
    ]
    return ingest_onto(
        messages, lambda route, _: stored_tables.get(route.table), routes
    )


def ingest_onto(
    messages: DataFrame,
    load_rows: Callable[[Route, DataFrame], DataFrame | None],
    routes: Sequence[Route] = ROUTES,
) -> IngestResult:
    """Like ``ingest``, but load the stored rows by calling ``load_rows(route, changes)``.

    The loader may omit any rows that the changes cannot match.
    """
    spark = messages.sparkSession
    if len({route.table for route in routes}) < len(routes):
        raise ValueError("Each table can be fed by one route only")
    validated = _validate_and_materialize(messages, routes)

    def merge_route(route: Route) -> Upserted:
        changes = to_changes(validated, route)
        table = empty_table(spark, route.schema)
        stored_rows = load_rows(route, changes)
        if stored_rows is not None:
            # Align the schemas, since either side may have columns that the other lacks.
            table = union_all([table, stored_rows])
            changes = union_all([changes, empty_table(spark, table.schema)])
        if route.key_columns:
            return upsert_mixed_keys(table, changes, route.key_columns)
        appended = table.unionByName(changes.select(*table.columns))
        return Upserted(appended, inserts=changes.select("seq").limit(0))

    results = map_concurrently(spark, merge_route, routes)
    inserts = {route.queue: result.inserts for route, result in zip(routes, results)}
    return IngestResult(
        tables={route.table: result.table for route, result in zip(routes, results)},
        rejects=to_rejects(validated),
        audit=_build_audit(validated, union_with_label(inserts, "queue")),
    )


def ingest_and_publish(
    output: OutputFolder,
    messages: DataFrame,
    stored_tables: Mapping[str, DataFrame],
    routes: Sequence[Route] = ROUTES,
) -> OutputFolder:
    """Publish the updated tables, ``rejects`` and ``audit`` together, replacing earlier output."""
    with scratch_scope(output.spark):
        result = ingest(messages, stored_tables, routes)
        return output.publish(
            result.tables | {"rejects": result.rejects, "audit": result.audit}
        )


def _validate_and_materialize(
    messages: DataFrame, routes: Sequence[Route]
) -> DataFrame:
    """Validate and materialize the messages, so the expensive parsing runs once for all tables."""
    validated = validate_messages(messages.select("seq", "queue", "body"), routes)
    rejected_body = when(col("reason").isNotNull(), col("body"))
    return materialize(validated.withColumn("body", rejected_body), "validated")


def _build_audit(validated: DataFrame, inserts: DataFrame) -> DataFrame:
    """Count messages by queue and outcome.

    To avoid shuffling the full log, count as if every key matched, then adjust for the inserts.
    """
    matched_outcome = outcome(
        has_key=col("key_name").isNotNull(),
        is_insert=lit(False),
        has_other_values=col("supplied") > 1,
    )
    label = (
        when(col("reason").isNotNull(), "reject")
        .otherwise(matched_outcome)
        .alias("outcome")
    )
    labelled = validated.select("seq", "queue", label)
    inserts = inserts.join(
        labelled.filter(col("outcome") == "noop").drop("queue"), "seq", "left"
    )
    count_adjustments = create_map(
        coalesce("outcome", lit("update")), lit(-1), lit("insert"), lit(1)
    )
    return (
        labelled.select("queue", "outcome", lit(1).alias("total"))
        .union(inserts.select("queue", explode(count_adjustments)))
        .groupBy("queue", "outcome")
        .agg(F.sum("total").alias("total"))
        .filter(col("total") > 0)
    )
