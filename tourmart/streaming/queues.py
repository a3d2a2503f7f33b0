"""Streaming queries on raw messages: archiving, queue health, top searches and deduplication."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, sha2, struct, unhex
from pyspark.sql.streaming import StreamingQuery

from tourmart import routes
from tourmart.functions.times import period_start, add_duration, utc_date
from tourmart.operators.joins import lookup_join
from tourmart.operators.messages import filter_by_queues, to_changes, validate_messages
from tourmart.operators.ranking import count_desc_order, top_rows
from tourmart.plans.reports.marketplace import TOP_SEARCHES, count_by
from tourmart.sources.scratch import materialize
from tourmart.streaming.stream import Stream, BatchWrites

DELAY_LIMIT = timedelta(seconds=60)

_DEDUP_KEY = ["received_on", "digest"]


def start_archive(stream: Stream) -> StreamingQuery:
    """Append every message unchanged to ``messages``, the log from which tables can be rebuilt."""
    return stream.start(
        stream.read("messages"), lambda batch: BatchWrites(append={"messages": batch})
    )


def start_queue_health(stream: Stream) -> StreamingQuery:
    """Count traffic, rejects and delayed deliveries per queue and hour, as updates to ``hours``."""
    hour_start = period_start("received_at", timedelta(hours=1)).alias("hour_start")
    hourly_metrics = (
        validate_messages(stream.read("messages"))
        .groupBy("queue", hour_start)
        .agg(
            count("*").alias("total"),
            count("reason").alias("rejected"),
            count_if(col("received_at") > add_duration("sent_at", DELAY_LIMIT)).alias(
                "delayed"
            ),
            F.sum(length("body")).alias("body_bytes"),
        )
    )

    def process_batch(updates: DataFrame) -> BatchWrites:
        return BatchWrites(append={"hours": stream.versioned(updates)})

    return stream.start(hourly_metrics, process_batch, stateful=True)


def start_top_requested(stream: Stream, searches: DataFrame) -> StreamingQuery:
    """Publish the most searched interest strings, including stored searches, as ``ranking``.

    Counts never decrease, so a string can only enter the ranking in a batch that contains it. Each
    batch therefore ranks only its own strings and the previous top N.
    """
    route = routes.SEARCHES
    incoming_searches = to_changes(
        validate_messages(
            filter_by_queues(stream.read("messages"), route.queue), [route]
        ),
        route,
    )

    def process_batch(streamed_counts: DataFrame) -> BatchWrites:
        initial_writes = {}
        if "stored_counts" in stream.output:
            stored_counts = stream.output.read("stored_counts")
        else:
            stored_counts = materialize(
                count_by(searches, "intereses"), "search-counts"
            )
            initial_writes["stored_counts"] = stored_counts

        # Wrap the key in a struct to make the join null-safe.
        join_key = struct("intereses").alias("key")
        matched_counts = lookup_join(
            stored_counts.select(join_key, "*"),
            streamed_counts.select(join_key),
            "key",
            "left_semi",
        )
        updated_counts = (
            matched_counts.drop("key")
            .unionByName(streamed_counts)
            .groupBy("intereses")
            .sum("total")
        )
        previous_top = stream.published("ranking", stored_counts).select(
            "intereses", "total"
        )
        totals = (
            previous_top.union(updated_counts)
            .groupBy("intereses")
            .agg(F.max("total").alias("total"))
        )
        ranking = top_rows(totals, count_desc_order("total", "intereses"), TOP_SEARCHES)
        return BatchWrites(
            initial_writes | {"ranking": ranking.select("place", "intereses", "total")}
        )

    return stream.start(
        count_by(incoming_searches, "intereses"), process_batch, stateful=True
    )


def start_resend_filter(
    stream: Stream, queue: str = routes.TOURISTS.queue
) -> StreamingQuery:
    """Deduplicate messages by body and UTC day, appending first occurrences to ``first_messages``.

    SHA-256 digests of the bodies are stored in the ``sightings`` table, and each batch reads only
    its own date range. A state store would need unbounded retention to avoid dropping late data.
    """
    messages = filter_by_queues(stream.read("messages"), queue)
    dedup_columns = {
        "received_on": utc_date("received_at"),
        "digest": unhex(sha2("body", 256)),
    }

    def process_batch(batch: DataFrame) -> BatchWrites:
        batch_digests = materialize(
            batch.withColumns(dedup_columns)
            .groupBy(*_DEDUP_KEY)
            .agg(F.min("seq").alias("seq"), count("*").alias("copies")),
            "sightings",
        )
        date_range = batch_digests.agg(
            F.min("received_on"), F.max("received_on")
        ).first()
        seen_digests = stream.published("sightings", batch_digests.limit(0))
        seen_in_range = seen_digests.filter(col("received_on").between(*date_range))
        new_digests = batch_digests.join(seen_in_range, _DEDUP_KEY, "left_anti")
        first_messages = batch.join(new_digests, "seq", "left_semi")
        return BatchWrites(
            append={"sightings": batch_digests, "first_messages": first_messages}
        )

    return stream.start(messages, process_batch)


def count_resends(digest_counts: DataFrame) -> DataFrame:
    """Return each retained message's ``seq``, date and count of dropped duplicates (``resends``)."""
    return (
        digest_counts.groupBy(*_DEDUP_KEY)
        .agg(F.min("seq").alias("seq"), (F.sum("copies") - 1).alias("resends"))
        .select("seq", "received_on", "resends")
    )
