"""Test that streaming matches batch results across micro-batch splits, crashes and restarts."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, xxhash64

from tests.expected import union_table_rows, expected, expected_audit, expected_rejects
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    make_message_rows,
    make_df,
    load,
    run_equivalent_sql,
)
from tourmart import routes
from tourmart.sources.outputs import OutputFolder
from tourmart.sources.tables import read_table
from tourmart.streaming import bookings, compaction, jobs, queues, services, visits
from tourmart.streaming.consumer import start_consumer
from tourmart.streaming.stream import Stream, get_latest_rows


class FailAfterPublish(OutputFolder):
    """Output folder that raises after publishing a batch, before Spark can commit it."""

    def publish(self, *tables, **options):
        super().publish(*tables, **options)
        raise InterruptedError


@pytest.fixture
def stream(spark, tmp_path):
    return Stream.under(spark, str(tmp_path))


def append_to_source(stream, df):
    df.write.parquet(stream.source, mode="append")


def run_batches(stream, batches, start_query):
    for batch_df in batches:
        append_to_source(stream, batch_df)
        start_query(stream).awaitTermination()
    return stream.output


def crash_after_publishing(stream, start_query):
    failing_stream = replace(
        stream, output=FailAfterPublish(stream.output.spark, stream.output.path)
    )
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        start_query(failing_stream).awaitTermination()


def test_consumer_matches_sequential_ingest(spark, awkward_tables, tmp_path):
    reference = expected(awkward_tables)
    result = jobs.streaming_ingest(spark, awkward_tables, str(tmp_path))
    output = OutputFolder(spark, str(tmp_path))
    audit = output.read("audit").groupBy("queue", "outcome").sum("total")
    assert output.version == 3
    assert_same_rows(result, union_table_rows(reference.tables, result.columns))
    assert_same_rows(
        output.read("rejects"), expected_rejects(awkward_tables, reference)
    )
    assert_same_rows(audit, expected_audit(awkward_tables, reference))


def test_crash_before_publish_causes_no_data_loss_or_duplicates(
    spark, small_tables, tmp_path
):
    reference, stats = expected(small_tables), []
    for route in routes.ROUTES:
        rows = [tuple(row.values()) for row in reference.tables[route.table]]
        sent = {
            m["seq"]
            for m in load(small_tables, "messages")
            if m["queue"] == route.queue
        }
        nulls = [value for row in rows for value in row if value is None]
        initial_rows = load(small_tables, route.table)
        rejected = sent & reference.reasons.keys()
        to_count = initial_rows, rows, set(rows), nulls, sent - rejected, rejected
        stats.append((route.table, *map(len, to_count)))
    assert_same_rows(
        jobs.streaming_ingest_restart(spark, small_tables, str(tmp_path)), stats
    )
    attempts = list((tmp_path / "rejects").iterdir())
    assert (
        len(attempts),
        len(OutputFolder(spark, str(tmp_path)).paths("rejects")),
    ) == (4, 3)


def test_batch_replayed_after_publish_is_skipped(spark, stream, tmp_path):
    start_query = partial(
        start_consumer, initial={}, routes=[routes.TOURISTS, routes.SERVICES]
    )
    messages = make_df(
        spark, "messages", make_message_rows((routes.TOURISTS.queue, '{"idTurista":1}'))
    )
    append_to_source(stream, messages)
    crash_after_publishing(stream, start_query)
    start_query(stream).awaitTermination()
    assert (stream.output.version, stream.output.read("tourists").count()) == (1, 1)

    # A new checkpoint starts a new stream, so its first batch is not treated as a replay.
    start_query(
        replace(stream, checkpoint_dir=str(tmp_path / "other"))
    ).awaitTermination()
    assert stream.output.read("tourists").count() == 2
    assert len(stream.output.paths("services")) == 1


def test_micro_batch_writes_only_changed_rows(spark, either_size, stream):
    stored = [(n, n % 5000, n, "pendiente") for n in range(10_000)]
    stream.output.publish({"bookings": make_df(spark, "bookings", stored)})
    base_paths = stream.output.paths("bookings")

    bodies = [f'{{"id":{n},"estado":"confirmada"}}' for n in range(0, 10_000, 100)]
    bodies += [
        '{"id":1,"_idServicio":13}',
        '{"_idServicio":13,"estado":"cancelada"}',
        '{"id":-9}',
    ]
    messages = make_df(
        spark,
        "messages",
        make_message_rows(*((routes.BOOKINGS.queue, b) for b in bodies)),
    )
    start_query = partial(start_consumer, initial={}, routes=[routes.BOOKINGS])
    output = run_batches(stream, [messages], start_query)

    *existing_paths, appended_path = output.paths("bookings")
    written_paths = [appended_path], output.paths("bookings", retracted=True)
    assert existing_paths == base_paths and [
        output.read_paths("bookings", p).count() for p in written_paths
    ] == [104, 103]
    changed = {n: (*stored[n][:3], "confirmada") for n in range(0, 10_000, 100)}
    changed |= {n: (n, 13, n, "cancelada") for n in (1, 13, 5013)} | {
        -9: (-9, None, None, None)
    }
    assert_same_rows(
        output.read("bookings"), list((dict(enumerate(stored)) | changed).values())
    )


def test_compaction_limits_folder_count_without_rewriting_large_base(
    spark, stream, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_FOLDERS", 2)
    output = stream.output.publish(
        {"large": spark.range(100_000), "small": spark.range(8)}
    )
    base_paths = output.paths("large")
    rewritten = set()
    for n in range(6):
        old, new = (
            dict.fromkeys(["large", "small"], spark.range(k, k + 1, 1, 1))
            for k in (n, -1)
        )
        output.publish(append=new, retract=old)
        for name in old:
            compaction.compact(output, name, "id")
            assert (
                max(len(output.paths(name, retracted)) for retracted in (False, True))
                <= 4
            )
            if not output.paths(name, retracted=True):
                rewritten.add(name)
    assert output.paths("large")[:1] == base_paths and rewritten == {"small"}
    assert_same_rows(output.read("small"), [(-1,)] * 6 + [(6,), (7,)])
    assert_same_rows(output.read("large").filter("id < 8"), output.read("small"))


def test_provider_feed_deduplicates_across_batches(spark, awkward_tables, stream):
    patches = read_table(spark, awkward_tables, "booking_patches")
    services_df = read_table(spark, awkward_tables, "services")
    start_query = partial(bookings.start_provider_feed, services=services_df)
    feed = run_batches(stream, [patches, patches], start_query).read("feed")
    assert_same_rows(
        feed, run_equivalent_sql(jobs.stream_bookings_with_service, awkward_tables)
    )


def test_top_requested_matches_reference_ranking(spark, any_tables):
    counts = Counter(
        row["intereses"] for row in expected(any_tables).tables["searches"]
    )
    ranking = sorted(
        counts.items(), key=lambda entry: (-entry[1], entry[0] is None, entry[0])
    )
    expected_rows = [(rank, *entry) for rank, entry in enumerate(ranking[:10], start=1)]
    assert_same_rows(jobs.stream_top_requested(spark, any_tables), expected_rows)


def test_queue_health_aggregates_hourly_metrics(spark, sample_tables):
    hourly_metrics = defaultdict(list)
    for m in load(sample_tables, "messages"):
        hour = m["received_at"].replace(minute=0, second=0, microsecond=0)
        delayed = bool(m["sent_at"]) and m["received_at"] - m["sent_at"] > timedelta(
            seconds=60
        )
        rejected = m["seq"] in expected(sample_tables).reasons
        hourly_metrics[m["queue"], hour].append((1, rejected, delayed, len(m["body"])))
    expected_rows = [
        (*key, *map(sum, zip(*metrics))) for key, metrics in hourly_metrics.items()
    ]
    assert_same_rows(jobs.stream_queue_health(spark, sample_tables), expected_rows)


def test_resend_filter_deduplicates_messages_per_day(spark, stream):
    midnight = BASE_TIMESTAMP + timedelta(hours=12)
    queue = routes.TOURISTS.queue
    arrival_times = [
        BASE_TIMESTAMP,
        BASE_TIMESTAMP,
        midnight - timedelta.resolution,
        midnight,
    ]
    messages = [(seq, queue, b"a", ts, None) for seq, ts in enumerate(arrival_times)]
    messages.append((4, queue, b"b", BASE_TIMESTAMP, None))
    batches = [
        make_df(spark, "messages", rows) for rows in (messages[:2], messages[2:])
    ]
    output = run_batches(stream, batches, queues.start_resend_filter)
    assert_same_rows(
        output.read("first_messages"), [messages[0], messages[3], messages[4]]
    )


def test_outcomes_update_with_event_time_and_late_requests(spark, stream):
    def patch(seq, booking_id, status, hours):
        return (
            seq,
            booking_id,
            None,
            None,
            status,
            BASE_TIMESTAMP + timedelta(hours=hours),
        )

    batches = [
        [
            patch(1, 7, "confirmada", -1),
            patch(2, 7, "pendiente", 0),
            patch(3, 8, None, 48),
        ],
        [patch(4, 8, None, 49)],
        [patch(5, 7, "pendiente", -2)],
    ]
    batch_dfs = [make_df(spark, "booking_patches", rows) for rows in batches]
    output = run_batches(stream, batch_dfs, bookings.start_decisions)
    outcomes = [
        get_latest_rows(output.read("outcomes", v), ["id"]).first().outcome
        for v in (1, 2, 3)
    ]
    assert outcomes == ["waiting", "overdue", "confirmada"]


def test_late_request_merges_two_sessions(spark, stream):
    def make_requests(*minutes):
        rows = [
            (m, BASE_TIMESTAMP + timedelta(minutes=m), "/api/dashboard-proveedor", "+3")
            for m in minutes
        ]
        return make_df(spark, "report_requests", rows)

    output = run_batches(
        stream, [make_requests(5, 65), make_requests(35)], visits.start_activity
    )
    assert visits.build_sessions(output.read("activity", version=1)).count() == 2
    merged = (
        3,
        BASE_TIMESTAMP + timedelta(minutes=5),
        BASE_TIMESTAMP + timedelta(minutes=65),
        3,
        1,
    )
    assert_same_rows(visits.build_sessions(output.read("activity")), [merged])


def test_source_accepts_any_streaming_dataframe(spark, stream, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "sent.txt").write_text('{"pais":"CR"}\n')
    source = spark.readStream.text(str(tmp_path / "lines")).select(
        xxhash64("value").alias("seq"),
        lit(routes.INTERESTS.queue).alias("queue"),
        col("value").cast("binary").alias("body"),
        *(lit(BASE_TIMESTAMP).alias(name) for name in ("received_at", "sent_at")),
    )
    stream = replace(stream, source=source)
    start_consumer(stream, {}, [routes.INTERESTS]).awaitTermination()
    assert_same_rows(stream.output.read("interests"), [("CR", None)])


def test_stream_with_trigger_interval_keeps_running(spark, stream):
    stream = replace(stream, interval="100 milliseconds")
    messages = make_df(spark, "messages", make_message_rows(("any", "{}")))
    append_to_source(stream, messages)
    query = queues.start_archive(stream)
    try:
        query.processAllAvailable()
        append_to_source(stream, messages)
        query.processAllAvailable()
    finally:
        query.stop()
    assert stream.output.read("messages").count() == 2
