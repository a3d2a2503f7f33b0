"""Streaming views of booking patches, which may arrive out of order or duplicated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tourmart.functions.text import normalized
from tourmart.functions.times import add_duration
from tourmart.operators.joins import lookup_join, filter_by_keys
from tourmart.schemas import CANCELLED, CONFIRMED, PENDING
from tourmart.sources.scratch import materialize
from tourmart.streaming.stream import Stream, BatchWrites

DECISION_DEADLINE = timedelta(hours=48)


def start_provider_feed(stream: Stream, services: DataFrame) -> StreamingQuery:
    """Append patches that have a service id to ``feed``, adding the provider and service name."""
    lookup_df = services.select(
        col("serviceid").alias("_idServicio"), "idProveedor", "serviceName"
    )
    lookup_df = materialize(lookup_df.distinct(), "offers")
    patches = (
        stream.read("booking_patches")
        .filter(col("_idServicio").isNotNull())
        .drop("sent_at")
    )

    def process_batch(batch_df: DataFrame) -> BatchWrites:
        new_patches = stream.output.unseen("feed", batch_df)
        enriched_df = lookup_join(
            new_patches, lookup_df, "_idServicio", "left", skewed_like=batch_df
        )
        feed_df = enriched_df.select(*batch_df.columns, "idProveedor", "serviceName")
        return BatchWrites(append={"feed": feed_df}, sort_keys={"feed": "seq"})

    return stream.start(patches, process_batch)


def start_decisions(
    stream: Stream, deadline: timedelta = DECISION_DEADLINE
) -> StreamingQuery:
    """Track whether each booking request was decided in time, writing updates to ``outcomes``.

    A late-arriving request can make any earlier decision the effective one, so fixed-size state
    per booking is not enough. Requests and decisions are appended to ``events``, sorted by booking
    id, and requests also to ``deadlines``, sorted by due time. Each batch looks up only its own
    bookings and those whose deadline expires as it advances ``clock``, the maximum event time.
    """
    patches = stream.read("booking_patches").dropna(subset=["id", "sent_at"])

    def process_batch(batch_df: DataFrame) -> BatchWrites:
        states = batch_df.select(
            "id", "sent_at", "seq", normalized("estado").alias("state")
        )
        new_events = states.filter(col("state").isin(PENDING, CONFIRMED, CANCELLED))
        due_at = unix_micros(add_duration("sent_at", deadline)).alias("micros")
        deadlines = new_events.filter(col("state") == PENDING).select("id", due_at)

        event_times = batch_df.select(unix_micros("sent_at").alias("micros"))
        previous_clock = stream.published("clock", event_times.limit(0))
        clock = event_times.unionByName(previous_clock).agg(
            F.max("micros").alias("micros")
        )
        previous_micros = _get_clock_micros(previous_clock)
        now_micros = _get_clock_micros(clock)

        due_df = stream.published("deadlines", deadlines.limit(0))
        due_df = due_df.filter(col("micros").between(previous_micros, now_micros))
        ids = materialize(
            new_events.select("id").union(due_df.select("id")).distinct(), "booking-ids"
        )
        previous_events = filter_by_keys(
            stream.published("events", new_events.limit(0)), ids, "id"
        )
        events = materialize(previous_events.unionByName(new_events), "booking-events")
        outcomes = stream.versioned(
            _compute_outcomes(events, timestamp_micros(now_micros), deadline)
        )
        return BatchWrites(
            replace={"clock": clock},
            append={"events": new_events, "deadlines": deadlines, "outcomes": outcomes},
            sort_keys={"events": "id", "deadlines": "micros"},
        )

    return stream.start(patches, process_batch)


def _get_clock_micros(clock: DataFrame) -> Column:
    """Return a single-row clock table's epoch microseconds as a literal, or null if it is empty."""
    row = clock.first()
    return lit(row.micros if row else None).cast("bigint")


def _compute_outcomes(events: DataFrame, now: Column, deadline: timedelta) -> DataFrame:
    is_request = col("state") == PENDING
    requests = (
        events.filter(is_request).groupBy("id").agg(F.min("sent_at").alias("asked_at"))
    )
    expires_at = add_duration("asked_at", deadline)
    is_decision = ~is_request & col("sent_at").between(col("asked_at"), expires_at)
    first_decision = F.min(when(is_decision, struct("sent_at", "seq", "state")))
    undecided_outcome = when(now > expires_at, "overdue").otherwise("waiting")
    return (
        lookup_join(events, requests, "id")
        .groupBy("id", "asked_at")
        .agg(
            coalesce(first_decision["state"], undecided_outcome).alias("outcome"),
            first_decision["sent_at"].alias("decided_at"),
        )
    )
