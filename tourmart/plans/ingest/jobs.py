"""Entry points that read the message log. Jobs that write output never modify their input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    length,
    lit,
    map_keys,
    when,
)
from pyspark.sql.types import StringType

from tourmart import routes
from tourmart.operators.messages import (
    clean_messages,
    decode,
    destination,
    filter_by_queues,
)
from tourmart.plans.ingest import inspection, preferences, quarantine
from tourmart.plans.ingest.combined import as_one_table, differences
from tourmart.plans.ingest.into_database import apply_messages
from tourmart.plans.ingest.merge import ingest, ingest_and_publish
from tourmart.routes import ROUTES, Route
from tourmart.schemas import TABLES
from tourmart.sources.database import Database
from tourmart.sources.instalments import in_seq_order
from tourmart.sources.outputs import OutputFolder
from tourmart.sources.scratch import keeps_only_result, scratch_scope
from tourmart.sources.tables import read_table, read_tables

_KEYED_TABLES = {route.table: route for route in ROUTES if route.key_columns}


def _read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def _ingest_route(
    spark: SparkSession, tables_dir: str, output_dir: str | None, route: Route
) -> DataFrame:
    messages = filter_by_queues(_read_messages(spark, tables_dir), route.queue)
    stored_tables = read_tables(spark, tables_dir, route.table, all_columns=True)
    output = ingest_and_publish(
        OutputFolder(spark, output_dir), messages, stored_tables, [route]
    )
    return output.read(route.table)


def backfill_tables(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all six tables from the message log alone, and return their rows."""
    output = ingest_and_publish(
        OutputFolder(spark, output_dir), _read_messages(spark, tables_dir), {}
    )
    return as_one_table({name: output.read(name) for name in TABLES})


def ingest_providers(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert provider messages, taking the account id from the nested user object."""
    return _ingest_route(spark, tables_dir, output_dir, routes.PROVIDERS)


def ingest_services(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert service messages. If the provider id comes first, update all its services."""
    return _ingest_route(spark, tables_dir, output_dir, routes.SERVICES)


def ingest_bookings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert booking messages, keyed on the first booking, service or tourist id in each."""
    return _ingest_route(spark, tables_dir, output_dir, routes.BOOKINGS)


def ingest_tourists(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append tourist profiles. ``idTurista`` is not an upsert key, so a resend adds a row."""
    return _ingest_route(spark, tables_dir, output_dir, routes.TOURISTS)


def ingest_tourists_declared_key(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    key: str = "idTurista",
) -> DataFrame:
    """Upsert tourist profiles on a declared key, so that a resend updates the tourist's rows."""
    return _ingest_route(spark, tables_dir, output_dir, routes.TOURISTS.with_key(key))


def ingest_searches(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append searches, with their interest lists concatenated into strings."""
    return _ingest_route(spark, tables_dir, output_dir, routes.SEARCHES)


def ingest_interests(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append declared interests, with their interest and country lists concatenated into strings."""
    return _ingest_route(spark, tables_dir, output_dir, routes.INTERESTS)


def interleaved_key_ingest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed in which two producers update each other's keys; return the three tables."""
    messages = read_table(spark, tables_dir, "interleaved_messages")
    stored_tables = read_tables(spark, tables_dir, *_KEYED_TABLES, all_columns=True)
    output = OutputFolder(spark, output_dir)
    ingest_and_publish(output, messages, stored_tables, list(_KEYED_TABLES.values()))
    return as_one_table({name: output.read(name) for name in stored_tables})


def ingest_into_database(
    spark: SparkSession,
    tables_dir: str,
    database: Database,
    output_dir: str | None = None,
    instalments: int = 1,
) -> DataFrame:
    """Apply the messages to a database's live tables, and count the quarantined ones by reason.

    ``instalments`` sets the number of batches, each applied in one transaction. Messages that the
    database has already processed are skipped.
    """
    messages = _read_messages(spark, tables_dir)
    output = OutputFolder(spark, output_dir)
    for batch_filter in in_seq_order(messages, instalments):
        apply_messages(database, messages.filter(batch_filter), output)
    return (
        output.read("rejects").groupBy("queue", "reason").agg(count("*").alias("total"))
    )


def ingest_audit(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count messages by queue and outcome: insert, update, no-op, append or reject."""
    output = OutputFolder(spark, output_dir)
    stored_tables = read_tables(spark, tables_dir, *_KEYED_TABLES, all_columns=True)
    with scratch_scope(spark):
        output.publish(
            {"audit": ingest(_read_messages(spark, tables_dir), stored_tables).audit}
        )
    return output.read("audit")


def rejected_messages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the messages that fail validation, and list them with their rejection reason."""
    output = quarantine.quarantine(
        OutputFolder(spark, output_dir), _read_messages(spark, tables_dir)
    )
    body_bytes = length("body").cast("bigint").alias("body_bytes")
    return output.read("rejects").select("seq", "queue", "reason", body_bytes)


@keeps_only_result
def replay_rejects(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    new_columns: Sequence[str] = ("canal", "revision"),
) -> DataFrame:
    """Add string columns to every schema and recover quarantined messages that become valid."""
    output = quarantine.quarantine(
        OutputFolder(spark, output_dir), _read_messages(spark, tables_dir)
    )
    column_types = dict.fromkeys(new_columns, StringType())
    replayed = quarantine.replay(
        output, [route.with_columns(**column_types) for route in ROUTES]
    )
    is_recovered = col("reason").isNull()
    recovered_values = (
        when(is_recovered, coalesce(*(col(r.table)[name] for r in ROUTES))).alias(name)
        for name in new_columns
    )
    new_reason = col("reason").alias("new_reason")
    return replayed.select("seq", "queue", "old_reason", new_reason, *recovered_values)


def route_by_queue(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition the raw log by target table (or ``unrouted``), and summarise traffic per queue."""
    partition_value = coalesce(destination(), lit("unrouted"))
    routed = _read_messages(spark, tables_dir).withColumn(
        "destination", partition_value
    )
    output = OutputFolder(spark, output_dir).publish(
        {"routed": routed}, partition_by="destination"
    )
    return inspection.queue_traffic(output.read("routed"))


def snapshot_changes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the service messages and list the rows whose occurrence count changed."""
    output = OutputFolder(spark, output_dir)
    old_snapshot = read_table(spark, tables_dir, "services", all_columns=True)
    changes = differences(old_snapshot, ingest_services(spark, tables_dir, output.path))
    return output.publish({"service_changes": changes}).read("service_changes")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each message's JSON decoding status, encoding layers and field names."""
    field_names = array_join(map_keys("document"), ",").alias("field_names")
    return decode(_read_messages(spark, tables_dir)).select(
        "seq", "status", "layers", field_names
    )


def clean_message_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the fields of each routed message after cleaning."""
    routed = filter_by_queues(
        _read_messages(spark, tables_dir), *(route.queue for route in ROUTES)
    )
    return inspection.fields(clean_messages(decode(routed)))


def detect_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the upsert key of each accepted message."""
    return inspection.message_keys(_read_messages(spark, tables_dir))


def message_key_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report where each queue's upsert key changes because producers put a different id first."""
    return inspection.key_stretches(_read_messages(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the fields and JSON types observed per queue, and which the table schemas lack."""
    return inspection.schema_drift(_read_messages(spark, tables_dir))


def flatten_service_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the messages that link services to preferences."""
    return preferences.service_links(_read_messages(spark, tables_dir))


def flatten_tourist_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the messages that link tourists to preferences."""
    return preferences.tourist_links(_read_messages(spark, tables_dir))
