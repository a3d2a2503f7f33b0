"""Tests for ingesting messages with interleaved key columns and tables with undeclared columns."""

from datetime import date
from decimal import Decimal

from tests import one_by_one
from tests.expected import union_table_rows
from tests.support import assert_same_rows, make_message_rows, make_df, load
from tourmart import routes
from tourmart.plans.ingest import jobs
from tourmart.plans.reports.jobs import bookings_with_service
from tourmart.sources.outputs import OutputFolder


def test_interleaved_key_ingest_matches_sequential_reference(spark, any_tables):
    keyed_routes = [route for route in routes.ROUTES if route.key_columns]
    existing_tables = {
        route.table: load(any_tables, route.table) for route in keyed_routes
    }
    reference = one_by_one.ReferenceIngest(
        load(any_tables, "interleaved_messages"), existing_tables, keyed_routes
    )
    result_df = jobs.interleaved_key_ingest(spark, any_tables)
    assert_same_rows(result_df, union_table_rows(reference.tables, result_df.columns))


def test_ingest_and_report_preserve_extra_columns(spark, tmp_path):
    schema = "id long, _idServicio long, _idTurista long, estado string, day date, price dec(5,2)"
    existing_rows = [
        (n, 100, 7, "pendiente", date(2025, 3, 3), Decimal("1.50")) for n in (1, 2)
    ]
    valid_bodies = [
        '{"id":1,"estado":"cancelada"}',
        '{"id":2,"price":-2.345}',
        '{"id":3,"DAY":"2024-02-29"}',
    ]
    invalid_bodies = [
        '{"day":"2025-02-29"}',
        '{"day":"2025-3-3"}',
        '{"day":20250303}',
        '{"price":999.995}',
    ]
    invalid_bodies += ['{"price":"1"}', '{"price":true}']
    tables = {
        "bookings": make_df(spark, schema, existing_rows),
        "messages": make_df(
            spark,
            "messages",
            make_message_rows(
                *((routes.BOOKINGS.queue, b) for b in valid_bodies + invalid_bodies)
            ),
        ),
        "services": make_df(spark, "services", [(1, 100, 3, "Yoga", 1)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(
        bookings_with_service(spark, str(tmp_path)),
        [(*r, "Yoga") for r in existing_rows],
    )

    output = OutputFolder(spark, f"{tmp_path}/output").publish(
        {"services": tables["services"]}
    )
    jobs.ingest_bookings(spark, str(tmp_path), output.path)
    expected = [
        (1, 100, 7, "cancelada", date(2025, 3, 3), Decimal("1.50"), "Yoga"),
        (2, 100, 7, "pendiente", date(2025, 3, 3), Decimal("-2.35"), "Yoga"),
        (3, None, None, None, date(2024, 2, 29), None, None),
    ]
    assert_same_rows(bookings_with_service(spark, output.path), expected)
    assert_same_rows(
        output.read("rejects").select("reason"), [("bad_type",)] * len(invalid_bodies)
    )
