"""Entry points that replay an archived log through a streaming query and return the final result.

The log is delivered in three chunks, and the query is stopped and resumed between them. Each output
directory is tied to one log: rerunning a job on it only completes an interrupted replay. To run a
query on live input, call its ``start_`` function with a ``Stream`` instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tourmart import routes
from tourmart.operators.messages import filter_by_queues
from tourmart.plans.ingest.combined import as_one_table
from tourmart.schemas import TABLES
from tourmart.sources.instalments import in_any_order, in_seq_order
from tourmart.sources.tables import read_table, read_tables
from tourmart.streaming import bookings, queues, recovery, services, visits
from tourmart.streaming.consumer import start_consumer
from tourmart.streaming.stream import Stream, get_latest_rows


def message_stream(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each raw message exactly once and return its ``seq``, queue and body size."""
    messages = read_table(spark, tables_dir, "messages")
    stream = Stream.under(spark, output_dir)
    output = stream.replay(messages, in_any_order(), queues.start_archive)
    body_bytes = length("body").cast("bigint").alias("body_bytes")
    return output.read("messages").select("seq", "queue", body_bytes)


def streaming_ingest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest messages into the six tables and return the union of their rows."""
    messages = read_table(spark, tables_dir, "messages")
    stream = Stream.under(spark, output_dir)
    start_query = partial(start_consumer, initial=read_tables(spark, tables_dir))
    output = stream.replay(messages, in_seq_order(messages), start_query)
    return as_one_table({name: output.read(name) for name in TABLES})


def streaming_ingest_restart(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Crash the consumer mid-batch, restart it, and return reconciliation metrics per table."""
    stream = Stream.under(spark, output_dir)
    initial = read_tables(spark, tables_dir)
    recovery.run_recovery_drill(
        stream, read_table(spark, tables_dir, "messages"), initial
    )
    return recovery.reconcile(initial, stream.output)


def stream_service_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert services from a stream with out-of-order and duplicate patches."""
    patches = read_table(spark, tables_dir, "service_patches")
    stream = Stream.under(spark, output_dir)
    start_query = partial(
        services.start_service_upsert, **read_tables(spark, tables_dir, "services")
    )
    return stream.replay(patches, in_any_order(), start_query).read("services")


def stream_provider_dashboard(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain service counts per provider as services are added, toggled or reassigned."""
    patches = read_table(spark, tables_dir, "service_patches")
    stream = Stream.under(spark, output_dir)
    start_query = partial(
        services.start_provider_dashboard, **read_tables(spark, tables_dir, "services")
    )
    return stream.replay(patches, in_seq_order(patches), start_query).read("dashboard")


def stream_top_requested(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a ranking of the ten most searched interest strings as search messages arrive."""
    messages = filter_by_queues(
        read_table(spark, tables_dir, "messages"), routes.SEARCHES.queue
    )
    stream = Stream.under(spark, output_dir)
    start_query = partial(
        queues.start_top_requested, **read_tables(spark, tables_dir, "searches")
    )
    return stream.replay(messages, in_any_order(), start_query).read("ranking")


def stream_queue_health(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly metrics per queue: traffic, rejects and delayed deliveries."""
    messages = read_table(spark, tables_dir, "messages")
    stream = Stream.under(spark, output_dir)
    output = stream.replay(messages, in_any_order(), queues.start_queue_health)
    return get_latest_rows(output.read("hours"), ["queue", "hour_start"])


def stream_drop_resends(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate raw tourist profile messages within each UTC day and count the resends."""
    messages = filter_by_queues(
        read_table(spark, tables_dir, "messages"), routes.TOURISTS.queue
    )
    stream = Stream.under(spark, output_dir)
    output = stream.replay(messages, in_seq_order(messages), queues.start_resend_filter)
    return queues.count_resends(output.read("sightings"))


def stream_bookings_with_service(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich booking patches with the provider and service name to build a live provider feed."""
    patches = read_table(spark, tables_dir, "booking_patches")
    stream = Stream.under(spark, output_dir)
    start_query = partial(
        bookings.start_provider_feed, **read_tables(spark, tables_dir, "services")
    )
    return stream.replay(patches, in_any_order(), start_query).read("feed")


def stream_booking_decisions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match booking requests with their decisions, and flag those pending for over 48 hours."""
    patches = read_table(spark, tables_dir, "booking_patches")
    stream = Stream.under(spark, output_dir)
    output = stream.replay(patches, in_any_order(), bookings.start_decisions)
    return get_latest_rows(output.read("outcomes"), ["id"])


def stream_dashboard_sessions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each provider's report requests, splitting on gaps of over 30 minutes."""
    requests = read_table(spark, tables_dir, "report_requests")
    stream = Stream.under(spark, output_dir)
    output = stream.replay(requests, in_any_order("request_id"), visits.start_activity)
    return visits.build_sessions(output.read("activity"))
