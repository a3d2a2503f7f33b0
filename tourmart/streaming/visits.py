"""Sessionization of provider dashboard visits from out-of-order report requests.

Spark's session windows would shuffle all of a high-volume provider's requests into one task, and
require a watermark except in complete output mode. Instead, the stream counts requests in tumbling
windows the size of the session gap. A session boundary cannot fall between requests in the same
window, so exact sessions can be reconstructed from those aggregates.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tourmart.functions.times import period_start, add_duration
from tourmart.operators.timeline import Timeline, before, up_to
from tourmart.plans.reports.requests import OK, validate_requests
from tourmart.streaming.stream import Stream, BatchWrites, get_latest_rows

SESSION_GAP = timedelta(minutes=30)

_ACTIVITY_KEY = ["provider_id", "route", "period"]


def start_activity(stream: Stream) -> StreamingQuery:
    """Aggregate valid requests per provider, route and period, as updates to ``activity``."""
    activity = (
        validate_requests(stream.read("report_requests"))
        .filter(col("status") == OK)
        .withColumn("period", period_start("requested_at", SESSION_GAP))
        .groupBy(*_ACTIVITY_KEY)
        .agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            count("*").alias("requests"),
        )
    )

    def process_batch(updates: DataFrame) -> BatchWrites:
        return BatchWrites(append={"activity": stream.versioned(updates)})

    return stream.start(activity, process_batch, stateful=True)


def build_sessions(activity: DataFrame) -> DataFrame:
    """Aggregate the published ``activity`` into one row per session."""
    periods = get_latest_rows(activity, _ACTIVITY_KEY).withColumn(
        "seq", unix_micros("first_at")
    )
    timeline = Timeline.of(periods)
    partition_keys = ["provider_id"]
    with_last_seen = timeline.scan(
        periods, partition_keys, {"last_seen": before(F.max, "last_at")}
    )
    session_start_seq = when(
        col("first_at") > add_duration("last_seen", SESSION_GAP), col("seq")
    )
    return (
        timeline.scan(
            with_last_seen, partition_keys, {"session": up_to(F.max, session_start_seq)}
        )
        .groupBy("provider_id", "session")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            count_distinct("route").alias("routes"),
        )
        .drop("session")
    )
