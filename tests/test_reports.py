"""Test reports and their exported files on a dataset small enough to verify by hand."""

import json
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    load,
    rows_of,
    settings,
    write_tables,
)
from tourmart.functions.provider_ids import require_provider_id
from tourmart.plans.reports import jobs, marketplace, provider
from tourmart.plans.reports.requests import REPORT_BY_ROUTE
from tourmart.sources import scratch
from tourmart.sources.outputs import OutputFolder
from tourmart.sources.tables import read_table, read_tables

MARKETPLACE_TABLES = {
    "providers": [(1, 1, "Sol"), (2, 3, "Luna"), (3, 2, None), (4, 4, "Sol")],
    "services": [
        (11, 100, 1, "Yoga", 1),
        (12, 101, 1, "Yoga", 0),
        (13, 102, 1, "Spa", None),
        (14, 103, 1, "Surf", 1),
        (15, 104, 2, "Termas", 1),
        (16, 105, 4, "Masaje", 1),
        (17, 106, 9, "Kayak", 2),
    ],
    "tourists": [
        (1, "F", "Perú", "soltero"),
        *[(2, "M", "PERU", "casado")] * 2,
        (3, None, "Perú"),
    ],
    "bookings": [
        (1, 100, 1, "confirmada"),
        (2, 100, 2, "pendiente"),
        (3, 101, 2, "confirmada"),
        (4, 102, 3, "cancelada"),
        (5, 102, 99, "confirmada"),
        (6, 104, 1, "pendiente"),
        (7, 999, 1, None),
    ],
    "searches": [
        *[("F", "soltero", "yoga,spa")] * 2,
        ("F", "soltero", "spa,yoga"),
        ("M",),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("marketplace"), **MARKETPLACE_TABLES)


def read_published_json(spark, output_dir, name):
    (table_dir,) = OutputFolder(spark, str(output_dir)).paths(name)
    parts = sorted(Path(table_dir).glob("part-*"))
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def read_published_documents(spark, output_dir):
    """Parse the concatenated part files and return the documents keyed by provider ID."""
    (table_dir,) = OutputFolder(spark, str(output_dir)).paths("documents")
    text = b"".join(
        part.read_bytes() for part in sorted(Path(table_dir).glob("part-*"))
    ).decode()
    documents, end = {}, -1
    while end + 1 < len(text):
        document, end = json.JSONDecoder().raw_decode(text, end + 1)
        documents[document["idProveedor"]] = document
    return documents


def test_rankings_are_sorted_with_nulls_last(spark, folder):
    expected = [("yoga,spa", 2), ("spa,yoga", 1), (None, 1)]
    assert rows_of(jobs.top_requested_services(spark, folder)) == expected
    assert rows_of(jobs.top_active_providers(spark, folder)) == [
        ("Sol", 3),
        ("Luna", 1),
    ]


@pytest.mark.parametrize(
    "argument", [None, 0, "-0", "", "abc", "1.5", 3.0, True, "1_0", 2**63]
)
def test_invalid_provider_id_fails_fast(argument):
    with pytest.raises(ValueError, match="idProveedor es requerido"):
        jobs.export_provider_reports(None, "no such folder", argument)


def test_provider_ids_may_be_signed_and_padded():
    assert [require_provider_id(raw_id) for raw_id in (3, "+003", " 3\n", -1)] == [
        3,
        3,
        3,
        -1,
    ]


def test_routes_resolve_to_reports(spark, folder, medium_tables):
    tables = read_tables(spark, folder)
    report_names = [*marketplace.all_reports(tables), *provider.all_reports(tables)]
    assert sorted(REPORT_BY_ROUTE.values()) == sorted(report_names)
    assert REPORT_BY_ROUTE.keys() == {
        r["route"] for r in load(medium_tables, "report_requests")
    }
    assert rows_of(jobs.answer_request(spark, folder, "/api/turistas", "ignored")) == [
        (4,)
    ]
    assert rows_of(
        jobs.answer_request(spark, folder, "/api/proveedor/total-reservas", 1)
    ) == [(5,)]
    for route in ("/api/dashboard-proveedor", "/api/nada"):
        with pytest.raises(ValueError):
            jobs.answer_request(spark, folder, route)


def test_individual_reports_accept_collation(spark, folder):
    route = "/api/proveedor/reservas-por-nacionalidad"
    collation = marketplace.FOLDED
    assert rows_of(jobs.answer_request(spark, folder, route, "1", collation)) == [
        ("PERU", 6)
    ]
    assert rows_of(jobs.tourists_by_nationality(spark, folder, collation)) == [
        ("PERU", 4)
    ]
    by_provider = jobs.provider_bookings_by_nationality(spark, folder, collation)
    assert_same_rows(by_provider, [(1, "PERU", 6), (2, "Perú", 1)])


def test_service_count_uses_single_filtered_scan(spark, tmp_path, monkeypatch, capsys):
    make_df(spark, "services", MARKETPLACE_TABLES["services"]).write.parquet(
        f"{tmp_path}/services.parquet"
    )
    monkeypatch.delattr(scratch, "_store")
    count_df = jobs.answer_request(
        spark, str(tmp_path), "/api/proveedor/total-servicios", "+1"
    )
    count_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "EqualTo(idProveedor,1)" in plan
    assert rows_of(count_df) == [(4,)]


def test_json_export_writes_explicit_nulls_and_replaces_previous_export(
    spark, folder, tmp_path
):
    for _ in range(2):
        jobs.export_reports_json(spark, folder, str(tmp_path))
    assert read_published_json(spark, tmp_path, "top_requested_services") == [
        {"intereses": "yoga,spa", "total": 2},
        {"intereses": "spa,yoga", "total": 1},
        {"intereses": None, "total": 1},
    ]


def test_provider_document_contents(spark, folder, tmp_path):
    jobs.export_provider_documents(spark, folder, str(tmp_path))
    documents = read_published_documents(spark, tmp_path)
    report_key = {"idProveedor": 1, "report": "provider_bookings_by_marital_status"}
    assert documents[1]["provider_bookings_by_marital_status"] == [
        report_key | {"place": 1, "estadoCivil": "casado", "total": 4},
        report_key | {"place": 2, "estadoCivil": "soltero", "total": 1},
        report_key | {"place": 3, "estadoCivil": None, "total": 1},
    ]
    assert documents[2]["provider_dashboard"]["nombre_empresa"] is None
    assert documents[3]["provider_service_list"] == []
    assert documents[3]["provider_booking_count"] == {"total_reservas": 0}


def test_lists_are_not_truncated_for_large_provider(spark, tmp_path):
    ids = range(110_000)
    folder = write_tables(
        tmp_path / "tables",
        services=[(n, n, 3, f"name {n:06d}", 1) for n in ids],
        bookings=[(n, n, 1, "pendiente") for n in [*ids, 7]],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        summary = jobs.export_provider_documents(spark, folder, str(tmp_path))
    assert rows_of(summary) == [
        (3, "Sin nombre", 110_000, 110_001, 110_000, 1, 0, 0, 0, "name 000007")
    ]
    (document,) = read_published_documents(spark, tmp_path).values()
    assert [entry["id"] for entry in document["provider_service_list"]] == list(ids)
    ranking = [
        int(entry["serviceName"][5:])
        for entry in document["provider_bookings_by_service"]
    ]
    assert ranking == [7, *ids[:7], *ids[8:]]
    assert len(list(tmp_path.glob("documents/*/part-*"))) > 1
