"""Report job entry points. Provider reports cover all providers unless stated otherwise.

Jobs that group by string columns accept a ``collation``; see ``marketplace`` for details.
"""

from collections.abc import Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourmart.functions.provider_ids import is_provider_id, require_provider_id
from tourmart.operators.messages import filter_by_queues
from tourmart.operators.ranking import count_desc_order
from tourmart.operators.reshape import union_all
from tourmart.plans.ingest.merge import ingest_and_publish
from tourmart.plans.quality.profile import profile_columns
from tourmart.plans.reports import documents, marketplace, provider, requests
from tourmart.plans.reports.figures import ONE_LABEL, publish_reports, with_one_label
from tourmart.plans.reports.marketplace import merge_collation_equal_groups
from tourmart.plans.reports.mart import BookingMart
from tourmart.plans.reports.one_provider import OneProvider
from tourmart.plans.reports.refresh import StatusReport
from tourmart.routes import ROUTES
from tourmart.session import map_concurrently
from tourmart.sources.database import Database, embedded_database
from tourmart.sources.instalments import in_seq_order
from tourmart.sources.outputs import OutputFolder
from tourmart.sources.scratch import keeps_only_result, materialize, scratch_scope
from tourmart.sources.tables import LazyTables, read_table, read_tables

LARGEST = "largest"

_PROVIDER_TABLES = ("providers", "services", "bookings", "tourists")


def admin_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count total, active and inactive services across the marketplace."""
    return marketplace.admin_dashboard(read_table(spark, tables_dir, "services"))


def preferences_by_profile(
    spark: SparkSession, tables_dir: str, collation: str | None = None
) -> DataFrame:
    """Count searches by gender, marital status and interests."""
    return marketplace.preferences_by_profile(
        read_table(spark, tables_dir, "searches"), collation
    )


def interests_by_country(
    spark: SparkSession, tables_dir: str, collation: str | None = None
) -> DataFrame:
    """Count declared interests by country."""
    return marketplace.interests_by_country(
        read_table(spark, tables_dir, "interests"), collation
    )


def providers_by_company(
    spark: SparkSession, tables_dir: str, collation: str | None = None
) -> DataFrame:
    """Count registrations per company name."""
    return marketplace.providers_by_company(
        read_table(spark, tables_dir, "providers"), collation
    )


def tourist_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the stored tourist profiles."""
    return marketplace.tourist_count(read_table(spark, tables_dir, "tourists"))


def tourists_by_gender(
    spark: SparkSession, tables_dir: str, collation: str | None = None
) -> DataFrame:
    """Count tourist profiles per gender."""
    return marketplace.tourists_by_gender(
        read_table(spark, tables_dir, "tourists"), collation
    )


def tourists_by_nationality(
    spark: SparkSession, tables_dir: str, collation: str | None = None
) -> DataFrame:
    """Count tourist profiles per country, as name/value pairs for charting."""
    return marketplace.tourists_by_nationality(
        read_table(spark, tables_dir, "tourists"), collation
    )


def top_requested_services(
    spark: SparkSession, tables_dir: str, collation: str | None = None
) -> DataFrame:
    """Return the ten most frequently searched interest lists."""
    return marketplace.top_requested_services(
        read_table(spark, tables_dir, "searches"), collation
    )


def top_active_providers(
    spark: SparkSession, tables_dir: str, collation: str | None = None
) -> DataFrame:
    """Return the five company names with the most active services."""
    tables = read_tables(spark, tables_dir, "providers", "services")
    return marketplace.top_active_providers(**tables, collation=collation)


def bookings_with_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every booking with all stored columns and its service name, if known."""
    return marketplace.report(
        _load_tables_lazily(spark, tables_dir), "bookings_with_service"
    )


def provider_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the provider id of each provider report request."""
    validated = requests.validate_requests(
        read_table(spark, tables_dir, "report_requests")
    )
    return validated.select("request_id", "status", "reason", "provider_id")


def answer_request(
    spark: SparkSession,
    tables_dir: str,
    route: str,
    provider_id: int | str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Give the report that a dashboard asks for by its path, such as ``/api/turistas``."""
    return requests.build_route_report(
        _load_tables_lazily(spark, tables_dir), route, provider_id, collation
    )


def answer_from_database(
    spark: SparkSession,
    database: Database,
    route: str,
    provider_id: int | str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Like ``answer_request``, but read from a database and push down the provider filter."""
    return requests.build_route_report(
        database.tables(spark), route, provider_id, collation
    )


@keeps_only_result
def answer_report_request(
    spark: SparkSession, tables_dir: str, collation: str | None = marketplace.FOLDED
) -> DataFrame:
    """Respond to the latest valid and latest rejected request logged for each provider route."""
    request_log = read_table(spark, tables_dir, "report_requests")
    return requests.respond_to_latest_requests(
        request_log, _load_tables_lazily(spark, tables_dir), collation
    )


def answer_dashboard_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respond to all logged provider dashboard requests, with errors for invalid provider ids."""
    return requests.build_dashboard_responses(
        read_table(spark, tables_dir, "report_requests"),
        **read_tables(spark, tables_dir, "providers", "services"),
    )


def report_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count daily requests per report, to track usage and spot clients sending invalid ids."""
    return requests.summarize_daily_usage(
        read_table(spark, tables_dir, "report_requests")
    )


def provider_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each provider's company name and its total, active and inactive service counts."""
    return provider.dashboard(**read_tables(spark, tables_dir, "providers", "services"))


def provider_service_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each provider's services, regardless of status."""
    tables = read_tables(spark, tables_dir, "providers", "services")
    return provider.count_services(
        provider.get_known_provider_ids(**tables), tables["services"]
    )


def provider_service_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each provider's services with their row id, name and status."""
    return provider.list_services(read_table(spark, tables_dir, "services"))


def provider_booking_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bookings per provider, including cancelled bookings."""
    provider_ids = provider.get_known_provider_ids(
        **read_tables(spark, tables_dir, "providers", "services")
    )
    return provider.with_total(
        provider_ids, _bookings_by(spark, tables_dir), "total_reservas"
    )


def provider_bookings_by_service(
    spark: SparkSession, tables_dir: str, collation: str | None = None
) -> DataFrame:
    """Rank each provider's service names by booking count."""
    counts = merge_collation_equal_groups(
        _bookings_by(spark, tables_dir, "serviceName"), collation
    )
    return provider.ranked(counts, "serviceName").withColumnRenamed(
        "total", "total_reservas"
    )


def provider_bookings_by_status(
    spark: SparkSession, tables_dir: str, collation: str | None = None
) -> DataFrame:
    """Count each provider's bookings per booking status."""
    return merge_collation_equal_groups(
        _bookings_by(spark, tables_dir, "estado"), collation
    )


def provider_bookings_by_gender(
    spark: SparkSession, tables_dir: str, collation: str | None = None
) -> DataFrame:
    """Count each provider's bookings per tourist gender."""
    return merge_collation_equal_groups(
        _guests_by(spark, tables_dir, "genero"), collation
    )


def provider_bookings_by_nationality(
    spark: SparkSession, tables_dir: str, collation: str | None = None
) -> DataFrame:
    """Count each provider's bookings per tourist country."""
    return merge_collation_equal_groups(
        _guests_by(spark, tables_dir, "pais"), collation
    )


def provider_bookings_by_marital_status(
    spark: SparkSession, tables_dir: str, collation: str | None = None
) -> DataFrame:
    """Rank tourist marital statuses by booking count for each provider."""
    counts = merge_collation_equal_groups(
        _guests_by(spark, tables_dir, "estadoCivil"), collation
    )
    return provider.ranked(counts, "estadoCivil")


def json_export(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    report: str = "bookings_with_service",
) -> DataFrame:
    """Publish one marketplace report as JSON, and return it as read back from the files."""
    report_df = marketplace.report(_load_tables_lazily(spark, tables_dir), report)
    return (
        OutputFolder(spark, output_dir)
        .publish({report: report_df}, file_format="json")
        .read(report)
    )


def export_reports_json(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Publish the ten marketplace reports as JSON and return the metrics from the output files."""
    reports = marketplace.all_reports(_load_tables_lazily(spark, tables_dir), collation)
    return publish_reports(OutputFolder(spark, output_dir), reports).drop("service_row")


def export_provider_reports(
    spark: SparkSession,
    tables_dir: str,
    provider_id: int | str,
    output_dir: str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Publish one provider's nine reports as JSON and return the metrics from the output files."""
    provider_reports = OneProvider(
        _load_tables_lazily(spark, tables_dir), provider_id, collation
    )
    output = OutputFolder(spark, output_dir)
    with scratch_scope(spark):
        return with_one_label(publish_reports(output, provider_reports.all_reports()))


def single_provider_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``export_provider_reports`` for the provider with the most services."""
    largest_provider_id = _get_largest_provider_id(
        read_table(spark, tables_dir, "services")
    )
    if largest_provider_id is None:
        return spark.createDataFrame([], ONE_LABEL)
    return export_provider_reports(spark, tables_dir, largest_provider_id, output_dir)


def report_from_database(
    spark: SparkSession,
    database: Database,
    provider_id: int | str | None = LARGEST,
    output_dir: str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Publish all 19 reports from a database as JSON and return the metrics from the output files.

    Each table is read once and the database is never written to. Strings are compared in Spark,
    so the database's collation has no effect. Defaults to the provider with the most services.
    """
    if provider_id != LARGEST:
        provider_id = require_provider_id(provider_id)
    output = OutputFolder(spark, output_dir)
    source_tables = database.tables(spark)
    with scratch_scope(spark):
        snapshots = map_concurrently(
            spark, lambda name: materialize(source_tables[name], name), source_tables
        )
        tables = dict(zip(source_tables, snapshots))
        reports = marketplace.all_reports(tables, collation)
        selected_id = (
            _get_largest_provider_id(tables["services"])
            if provider_id == LARGEST
            else provider_id
        )
        if selected_id is not None:
            reports |= OneProvider(tables, selected_id, collation).all_reports()
        return publish_reports(output, reports)


def export_provider_documents(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Publish one JSON document per provider with all its reports, and summarize each document."""
    output = OutputFolder(spark, output_dir)
    with scratch_scope(spark):
        reports = provider.all_reports(
            read_tables(spark, tables_dir, *_PROVIDER_TABLES), collation
        )
        output.publish(
            {"documents": documents.assemble_documents(reports)}, file_format="text"
        )
    return documents.summarize_documents(output.read("documents"))


def publish_booking_mart(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the booking facts and deduplicated dimensions, and return the denormalized view."""
    mart = BookingMart.of(_load_tables_lazily(spark, tables_dir))
    output = OutputFolder(spark, output_dir).publish(mart._asdict())
    return BookingMart(*map(output.read, BookingMart._fields)).flattened()


def ingest_then_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the messages, then publish each provider's summary metrics from the updated tables."""
    routes = [route for route in ROUTES if route.table in _PROVIDER_TABLES]
    messages = filter_by_queues(
        read_table(spark, tables_dir, "messages"), *(r.queue for r in routes)
    )
    existing_tables = read_tables(
        spark, tables_dir, *_PROVIDER_TABLES, all_columns=True
    )
    output = ingest_and_publish(
        OutputFolder(spark, output_dir), messages, existing_tables, routes
    )
    summary = (
        provider_dashboard(spark, output.path)
        .transform(
            provider.with_total, _bookings_by(spark, output.path), "total_reservas"
        )
        .transform(provider.with_total, _guests_by(spark, output.path), "guest_rows")
    )
    return output.publish({"headlines": summary}, file_format="json").read("headlines")


def incremental_report_refresh(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Publish booking counts by provider and status, apply patches, and compare the totals."""
    tables = read_tables(spark, tables_dir, "bookings", "services")
    report = StatusReport(OutputFolder(spark, output_dir), **tables)
    report.recount()
    before = report.read().withColumnRenamed("total", "total_before")
    patches = read_table(spark, tables_dir, "booking_patches")
    for batch_filter in in_seq_order(patches, num_batches):
        report.apply(patches.filter(batch_filter))
    total_cols = ["total_before", "total_after"]
    return (
        union_all([before, report.read().withColumnRenamed("total", "total_after")])
        .groupBy("idProveedor", "estado")
        .agg(*(F.sum(name).alias(name) for name in total_cols))
        .fillna(0, total_cols)
    )


def database_round_trip(
    spark: SparkSession, tables_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the six tables to a database, then read back and profile them to check for data loss.

    Each table is written twice to verify that publishing overwrites existing rows. If ``database``
    is omitted, an embedded database is used, which only works in local mode.
    """
    tables = read_tables(spark, tables_dir)
    with nullcontext(database) if database else embedded_database(spark) as target:
        for name in 2 * list(tables):
            target.publish(name, tables[name])
        profile = profile_columns(target.tables(spark)).select(
            "table_name",
            "column_name",
            "total_rows",
            "null_rows",
            "distinct_values",
            "text_bytes",
        )
        return materialize(profile, "database-profile")


def _bookings_by(spark: SparkSession, tables_dir: str, *group_cols: str) -> DataFrame:
    services, bookings = read_tables(spark, tables_dir, "services", "bookings").values()
    return provider.count_bookings_by(services, bookings, *group_cols)


def _guests_by(spark: SparkSession, tables_dir: str, *group_cols: str) -> DataFrame:
    tables = read_tables(spark, tables_dir, "services", "bookings", "tourists")
    return provider.count_bookings_by_tourist_columns(*tables.values(), *group_cols)


def _load_tables_lazily(
    spark: SparkSession, tables_dir: str
) -> Mapping[str, DataFrame]:
    """Load tables on demand. Only bookings keeps undeclared columns, since a report shows them."""
    return LazyTables(
        lambda name: read_table(spark, tables_dir, name, name == "bookings")
    )


def _get_largest_provider_id(services: DataFrame) -> int | None:
    service_counts = services.filter(is_provider_id()).groupBy("idProveedor").count()
    largest = service_counts.orderBy(*count_desc_order("count", "idProveedor")).first()
    return largest.idProveedor if largest else None
