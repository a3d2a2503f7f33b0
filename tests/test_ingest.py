"""Compare the jobs that read the message log with a sequential reference implementation."""

import shutil
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.types import StringType

from tests import one_by_one
from tests.expected import (
    union_table_rows,
    read_decoded_messages,
    expected,
    expected_audit,
    expected_rejects,
)
from tests.support import (
    assert_same_rows,
    make_message_rows,
    make_df,
    load,
    write_tables,
)
from tourmart import routes
from tourmart.plans.changes.jobs import mixed_key_upsert, ordered_upsert
from tourmart.plans.ingest import jobs
from tourmart.plans.ingest.merge import ingest
from tourmart.plans.insights.jobs import preference_supply_demand
from tourmart.plans.quality.jobs import booking_fanout
from tourmart.plans.reports.jobs import ingest_then_report, provider_dashboard
from tourmart.routes import ROUTES
from tourmart.schemas import BOOKING_KEYS, TABLES
from tourmart.sources.outputs import OutputFolder


def test_ingest_end_to_end(spark):
    providers = routes.PROVIDERS
    services = routes.SERVICES
    bookings = routes.BOOKINGS
    message_rows = make_message_rows(
        (
            providers.queue,
            '{"id":1,"idProveedor":10,"nombre_empresa":"Sol","usuarios":{"id":7}}',
        ),
        (providers.queue, '{"id":1,"nombre_empresa":null,"usuarios":{"id":8}}'),
        (providers.queue, '{"id":1,"usuarios":{"id":null}}'),
        (providers.queue, '"{\\"id\\":2}"'),
        (
            services.queue,
            '{"serviceId":100,"idProveedor":10,"serviceName":"Yoga","estado":true}',
        ),
        (services.queue, '{"id":null,"serviceid":101,"idProveedor":10,"estado":1}'),
        (services.queue, '{"idProveedor":10,"estado":0}'),
        (services.queue, '{"serviceid":"100","estado":1}'),
        (services.queue, '{"serviceid":100,"serviceName":"Lost","estado":"abc"}'),
        (routes.TOURISTS.queue, '{"idTurista":5,"pais":"Perú"}'),
        (routes.TOURISTS.queue, '{"idTurista":5,"pais":"Perú"}'),
        (bookings.queue, '{"_idServicio":100,"_idTurista":5,"estado":"pendiente"}'),
        (bookings.queue, '{"_idServicio":100,"_idTurista":6,"estado":"confirmada"}'),
        (
            bookings.queue,
            '{"id":1,"_idServicio":100,"_idTurista":5,"estado":"pendiente"}',
        ),
        (routes.INTERESTS.queue, '{"pais":["CR","PA"],"intereses":["yoga","spa"]}'),
        (routes.SEARCHES.queue, "{}"),
    )
    result = ingest(make_df(spark, "messages", message_rows), {})
    expected_tables = {
        "providers": [(1, 10, "Sol", 8), (2, None, None, None)],
        "services": [(None, 100, 10, "Yoga", 1), (None, 101, 10, None, 0)],
        "tourists": [(5, None, "Perú", None)] * 2,
        "bookings": [(None, 100, 6, "confirmada"), (1, 100, 5, "pendiente")],
        "interests": [("CR,PA", "yoga,spa")],
        "searches": [(None, None, None)],
    }
    for name, rows in expected_tables.items():
        assert_same_rows(result.tables[name], rows)
    outcome_counts = {"insert": 6, "update": 4, "noop": 1, "append": 4, "reject": 1}
    assert_same_rows(
        result.audit.groupBy("outcome").sum("total"), outcome_counts.items()
    )


def test_backfill(spark, any_tables, tmp_path):
    reference = expected(any_tables, from_empty=True)
    result_df = jobs.backfill_tables(spark, any_tables, str(tmp_path))
    output = OutputFolder(spark, str(tmp_path))
    assert_same_rows(result_df, union_table_rows(reference.tables, result_df.columns))
    assert_same_rows(output.read("audit"), expected_audit(any_tables, reference))
    assert_same_rows(output.read("rejects"), expected_rejects(any_tables, reference))
    assert {name: output.read(name).schema for name in TABLES} == TABLES


@pytest.mark.parametrize("table", TABLES)
def test_ingest_into_existing_table(spark, sample_tables, table):
    result_df = getattr(jobs, f"ingest_{table}")(spark, sample_tables)
    assert_same_rows(result_df, expected(sample_tables).tables[table])


def test_rerun_overwrites_output(spark, awkward_tables, tmp_path):
    for _ in range(2):
        result_df = jobs.ingest_tourists(spark, awkward_tables, str(tmp_path))
    assert_same_rows(result_df, expected(awkward_tables).tables["tourists"])


def test_ingest_with_declared_key(spark, sample_tables):
    reference = expected(
        sample_tables, route_list=(routes.TOURISTS.with_key("idTurista"),)
    )
    result_df = jobs.ingest_tourists_declared_key(spark, sample_tables)
    assert_same_rows(result_df, reference.tables["tourists"])


def test_audit(spark, sample_tables):
    expected_rows = expected_audit(sample_tables, expected(sample_tables))
    assert_same_rows(jobs.ingest_audit(spark, sample_tables), expected_rows)


def test_rejected_messages(spark, sample_tables):
    rejects = expected_rejects(sample_tables, expected(sample_tables))
    expected_rows = [
        (seq, queue, reason, len(body)) for seq, queue, body, reason in rejects
    ]
    assert_same_rows(jobs.rejected_messages(spark, sample_tables), expected_rows)


def test_replay_rejects(spark, sample_tables, tmp_path):
    extended_routes = tuple(
        r.with_columns(canal=StringType(), revision=StringType()) for r in ROUTES
    )
    before = expected(sample_tables)
    after = expected(sample_tables, route_list=extended_routes)
    expected_rows = []
    for seq, queue, _, reason in expected_rejects(sample_tables, before):
        _, values = after.changes.get(seq, (None, {}))
        added_values = values.get("canal"), values.get("revision")
        expected_rows.append(
            (seq, queue, reason, after.reasons.get(seq), *added_values)
        )
    assert_same_rows(
        jobs.replay_rejects(spark, sample_tables, str(tmp_path)), expected_rows
    )

    output = OutputFolder(spark, str(tmp_path))
    assert_same_rows(output.read("rejects"), expected_rejects(sample_tables, after))
    recovered_seqs = [
        row.seq for name in TABLES for row in output.read(f"recovered_{name}").collect()
    ]
    assert sorted(recovered_seqs) == sorted(
        before.reasons.keys() - after.reasons.keys()
    )


def test_replay_rejects_is_idempotent(spark, tmp_path):
    message_rows = make_message_rows(
        (routes.TOURISTS.queue, '{"idTurista":1,"canal":"web"}')
    )
    tables_dir = write_tables(tmp_path, messages=message_rows)
    output = OutputFolder(spark, f"{tmp_path}/output")
    for _ in range(2):
        jobs.replay_rejects(spark, tables_dir, output.path)
    assert output.read("recovered_tourists").count() == 1


def test_ordered_upsert_is_idempotent(spark, awkward_tables, tmp_path):
    first_run_df = ordered_upsert(spark, awkward_tables, str(tmp_path))
    shutil.copy(f"{awkward_tables}/service_patches.parquet", tmp_path)
    for _ in range(2):
        assert_same_rows(
            ordered_upsert(spark, str(tmp_path), str(tmp_path)), first_run_df
        )


def test_number_to_string_conversion_preserves_precision(spark, tmp_path):
    numbers = [
        "1e400",
        "-1.50E-400",
        "123456789" * 5,
        "0." + "987654321" * 5,
        "1" + "0" * 40 + ".0",
    ]
    numbers += ["12.5e1", "1.25e+001", "-0e5", "0.001e2", "100e-2"]
    bodies = [
        f'{{"idTurista":{n},"pais":{number}}}'
        for n, number in enumerate(numbers, start=1)
    ]
    tables_dir = write_tables(
        tmp_path,
        messages=make_message_rows(*((routes.TOURISTS.queue, b) for b in bodies)),
    )
    expected_rows = [
        (n, one_by_one.text(Decimal(number)))
        for n, number in enumerate(numbers, start=1)
    ]
    fields_df = jobs.clean_message_fields(spark, tables_dir).filter(
        "field_name = 'pais'"
    )
    assert_same_rows(fields_df.select("seq", "field_value"), expected_rows)
    assert_same_rows(
        jobs.ingest_tourists(spark, tables_dir).select("idTurista", "pais"),
        expected_rows,
    )


def test_routing_preserves_all_messages(spark, awkward_tables, tmp_path):
    jobs.route_by_queue(spark, awkward_tables, str(tmp_path))
    (routed_dir,) = OutputFolder(spark, str(tmp_path)).paths("routed")
    table_by_queue = {route.queue: route.table for route in ROUTES}
    messages = load(awkward_tables, "messages")
    for name in [*TABLES, "unrouted"]:
        expected_rows = [
            m for m in messages if table_by_queue.get(m["queue"], "unrouted") == name
        ]
        assert_same_rows(
            spark.read.parquet(f"{routed_dir}/destination={name}"), expected_rows
        )


def test_snapshot_changes(spark, awkward_tables):
    before = Counter(tuple(row.values()) for row in load(awkward_tables, "services"))
    after = Counter(
        tuple(row.values()) for row in expected(awkward_tables).tables["services"]
    )
    changes = [
        (*row, before[row], after[row])
        for row in before | after
        if before[row] != after[row]
    ]
    assert_same_rows(jobs.snapshot_changes(spark, awkward_tables), changes)


def test_decode_messages(spark, sample_tables):
    result_df = jobs.decode_messages(spark, sample_tables)
    valid_rows = [
        (seq, "ok", layers, ",".join(doc))
        for seq, _, doc, layers in read_decoded_messages(sample_tables)
    ]
    assert_same_rows(result_df.dropna(thresh=3), valid_rows)
    assert result_df.count() == len(load(sample_tables, "messages"))


def test_clean_message_fields(spark, sample_tables):
    expected_rows = [
        (
            seq,
            name,
            json_type,
            None if json_type in ("array", "object") else one_by_one.text(value),
        )
        for route in ROUTES
        for seq, _, document, _ in read_decoded_messages(sample_tables, route.queue)
        for name, value in one_by_one.clean_document(document, route.table).items()
        for json_type in [one_by_one.kind(value)]
    ]
    assert_same_rows(jobs.clean_message_fields(spark, sample_tables), expected_rows)


def test_detect_key(spark, sample_tables):
    queue_by_seq = {
        message["seq"]: message["queue"] for message in load(sample_tables, "messages")
    }
    expected_rows = [
        (
            seq,
            queue_by_seq[seq],
            key and key.lower(),
            values.get(key),
            len(values) - bool(key),
        )
        for seq, (key, values) in expected(sample_tables).changes.items()
    ]
    assert_same_rows(jobs.detect_key(spark, sample_tables), expected_rows)


def test_groups_consecutive_messages_by_key_column(spark, any_tables):
    queue_by_seq = {
        message["seq"]: message["queue"] for message in load(any_tables, "messages")
    }
    changes = expected(any_tables).changes
    keyed_rows = sorted(
        (queue_by_seq[seq], seq, key.lower())
        for seq, (key, _) in changes.items()
        if key
    )
    expected_rows = []
    for (queue, key), run in groupby(keyed_rows, key=itemgetter(0, 2)):
        seqs = [seq for _, seq, _ in run]
        expected_rows.append((queue, key, len(seqs), seqs[0], seqs[-1]))
    assert_same_rows(jobs.message_key_stretches(spark, any_tables), expected_rows)


def test_schema_drift(spark, sample_tables):
    known_columns = {
        (route.queue, name.lower()) for route in ROUTES for name in route.schema.names
    }
    seqs_by_field = defaultdict(list)
    for seq, queue, document, _ in read_decoded_messages(sample_tables):
        for name, value in document.items():
            seqs_by_field[queue, name, one_by_one.kind(value)].append(seq)
    expected_rows = [
        (
            queue,
            name,
            json_type,
            len(seqs),
            min(seqs),
            max(seqs),
            (queue, name.lower()) in known_columns,
        )
        for (queue, name, json_type), seqs in seqs_by_field.items()
    ]
    assert_same_rows(jobs.schema_drift_report(spark, sample_tables), expected_rows)


def links(tables_dir, queue, *id_fields):
    for seq, _, document, _ in read_decoded_messages(tables_dir, queue):
        nested = document.get("preferencia")
        fields = document | (nested if isinstance(nested, dict) else {})
        # The singular form of the link ID field takes precedence over the plural form.
        values = [
            fields.get(name.removesuffix("s"), fields.get(name)) for name in id_fields
        ]
        ids = [v if type(v) is int and abs(v) < 2**63 else None for v in values]
        yield seq, *ids, one_by_one.kind(nested) not in ("null", "object")


def get_service_links(tables_dir):
    return links(
        tables_dir, routes.SERVICE_PREFERENCE_QUEUE, "_idServicio", "_idPreferencias"
    )


def get_tourist_links(tables_dir):
    id_fields = "_idTuristaXPreferencias", "_idTurista", "_idPreferencias"
    return links(tables_dir, routes.TOURIST_PREFERENCE_QUEUE, *id_fields)


def test_flatten_service_preferences(spark, sample_tables):
    result_df = jobs.flatten_service_preferences(spark, sample_tables)
    assert_same_rows(result_df, get_service_links(sample_tables))


def test_flatten_tourist_preferences(spark, sample_tables):
    result_df = jobs.flatten_tourist_preferences(spark, sample_tables)
    assert_same_rows(result_df, get_tourist_links(sample_tables))


def test_preference_supply_and_demand(spark, any_tables):
    demand = defaultdict(set)
    supply = defaultdict(set)
    for ids_by_preference, rows in (
        (demand, get_tourist_links(any_tables)),
        (supply, get_service_links(any_tables)),
    ):
        for *_, entity_id, preference, _ in rows:
            if None not in (entity_id, preference):
                ids_by_preference[preference].add(entity_id)
    active_ids = {
        s["serviceid"] for s in load(any_tables, "services") if s["estado"] == 1
    }
    booked_pairs = [
        (b["_idTurista"], b["_idServicio"]) for b in load(any_tables, "bookings")
    ]
    rows = []
    for preference in {*demand, *supply}:
        tourists, services = demand[preference], supply[preference]
        served_tourists = tourists & {
            tourist for tourist, service in booked_pairs if service in services
        }
        rows.append(
            (
                preference,
                *map(len, (tourists, services, services & active_ids, served_tourists)),
            )
        )
    assert_same_rows(preference_supply_demand(spark, any_tables), rows)


def test_booking_patches_with_mixed_keys(spark, any_tables):
    reference = one_by_one.ReferenceTable(
        TABLES["bookings"].names, load(any_tables, "bookings")
    )
    patches = {patch["seq"]: patch for patch in load(any_tables, "booking_patches")}
    for _, patch in sorted(patches.items()):
        reference.apply(
            patch, next((key for key in BOOKING_KEYS if patch[key] is not None), None)
        )
    assert_same_rows(mixed_key_upsert(spark, any_tables), reference.rows)
