"""Validate and respond to report requests, individually or in bulk from a request log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    nullif,
    when,
)
from pyspark.sql.types import StructType

from tourmart.functions.provider_ids import PROVIDER_ID_ERROR, parse_integer_argument
from tourmart.functions.times import utc_date
from tourmart.operators.reshape import union_all
from tourmart.plans.reports import marketplace, provider
from tourmart.plans.reports.figures import ONE_LABEL, figures, with_one_label
from tourmart.plans.reports.one_provider import OneProvider
from tourmart.session import map_concurrently
from tourmart.sources.scratch import materialize
from tourmart.sources.tables import empty_table

DASHBOARD_ROUTE = "/api/dashboard-proveedor"
PROVIDER_ROUTE_PREFIX = "/api/proveedor/"
OK, BAD_REQUEST = 200, 400

# Maps each dashboard API route to its report name.
REPORT_BY_ROUTE = {
    DASHBOARD_ROUTE: "provider_dashboard",
    "/api/dashboard-admin": "admin_dashboard",
    "/api/preferencias-usuario": "preferences_by_profile",
    "/api/intereses-usuario": "interests_by_country",
    "/api/proveedores": "providers_by_company",
    "/api/turistas": "tourist_count",
    "/api/turistas-genero": "tourists_by_gender",
    "/api/servicios-mas-solicitados": "top_requested_services",
    "/api/top-proveedores-activos": "top_active_providers",
    "/api/turistas-nacionalidad": "tourists_by_nationality",
    "/api/reservas": "bookings_with_service",
    "/api/proveedor/total-servicios": "provider_service_count",
    "/api/proveedor/lista-servicios": "provider_service_list",
    "/api/proveedor/total-reservas": "provider_booking_count",
    "/api/proveedor/reservas-por-servicio": "provider_bookings_by_service",
    "/api/proveedor/reservas-por-estado": "provider_bookings_by_status",
    "/api/proveedor/reservas-por-genero": "provider_bookings_by_gender",
    "/api/proveedor/reservas-por-nacionalidad": "provider_bookings_by_nationality",
    "/api/proveedor/reservas-por-estado-civil": "provider_bookings_by_marital_status",
}


def build_route_report(
    tables: Mapping[str, DataFrame],
    route: str,
    raw_provider_id: int | str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Build only the report for ``route``, using the raw provider id from the request.

    Raises ``ValueError`` before reading any table if the route is unknown or a required provider
    id is missing.
    """
    if route not in REPORT_BY_ROUTE:
        raise ValueError(f"Unknown route {route!r}")
    name = REPORT_BY_ROUTE[route]
    if name in marketplace.REPORTS:
        return marketplace.report(tables, name, collation)
    return OneProvider(tables, raw_provider_id, collation).report(name)


def respond_to_latest_requests(
    requests: DataFrame, tables: Mapping[str, DataFrame], collation: str | None = None
) -> DataFrame:
    """Respond to the latest valid and latest rejected request for each provider route.

    A valid request returns its report's metrics; a rejected one returns a row with the ``error``.
    """
    validated = validate_requests(requests.filter(col("route").isin(*REPORT_BY_ROUTE)))
    latest = validated.groupBy("route", "status").agg(
        F.max("request_id").alias("request_id"),
        max_by("idProveedor", "request_id").alias("sent"),
    )
    latest = materialize(latest, "latest-requests")

    def build_response(request: Row) -> DataFrame:
        report = build_route_report(tables, request.route, request.sent, collation)
        metrics = with_one_label(figures({REPORT_BY_ROUTE[request.route]: report}))
        return metrics.withColumns(
            {"request_id": lit(request.request_id), "status": lit(OK)}
        )

    spark = requests.sparkSession
    is_ok = col("status") == OK
    responses = map_concurrently(spark, build_response, latest.filter(is_ok).collect())
    error = lit(PROVIDER_ID_ERROR).alias("error")
    error_responses = latest.filter(~is_ok).select("request_id", "status", error)
    return union_all(
        [error_responses, empty_table(spark, StructType.fromDDL(ONE_LABEL)), *responses]
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Filter to requests needing a provider id; add ``status``, ``reason`` and ``provider_id``."""
    parsed_id = parse_integer_argument("idProveedor")
    reason = (
        when(col("idProveedor").isNull(), "missing")
        .when(parsed_id.isNull(), "not_integer")
        .when(parsed_id == 0, "zero")
    )
    is_valid = col("reason").isNull()
    return (
        requests.filter(_needs_provider_id())
        .withColumn("reason", reason)
        .withColumn("status", when(is_valid, OK).otherwise(BAD_REQUEST))
        .withColumn("provider_id", when(is_valid, parsed_id))
    )


def build_dashboard_responses(
    requests: DataFrame, providers: DataFrame, services: DataFrame
) -> DataFrame:
    """Return the provider's metrics or an error for each dashboard request."""
    dashboard_requests = validate_requests(
        requests.filter(col("route") == DASHBOARD_ROUTE)
    ).select("request_id", "status", col("provider_id").alias("idProveedor"))
    is_ok = col("status") == OK
    return provider.dashboard(providers, services, dashboard_requests).select(
        "request_id",
        "status",
        when(~is_ok, PROVIDER_ID_ERROR).alias("error"),
        *(when(is_ok, col(name)).alias(name) for name in provider.DASHBOARD_COLUMNS),
    )


def summarize_daily_usage(requests: DataFrame) -> DataFrame:
    """Count requests, rejected requests and distinct providers served per route and UTC day."""
    provider_id = nullif(parse_integer_argument("idProveedor"), lit(0))
    return requests.groupBy("route", utc_date("requested_at").alias("day")).agg(
        count("*").alias("requests"),
        count_if(_needs_provider_id() & provider_id.isNull()).alias("refused"),
        count_distinct(when(_needs_provider_id(), provider_id)).alias("providers"),
    )


def _needs_provider_id() -> Column:
    return (col("route") == DASHBOARD_ROUTE) | col("route").startswith(
        PROVIDER_ROUTE_PREFIX
    )
