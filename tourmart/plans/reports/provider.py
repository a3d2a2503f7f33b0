"""The nine provider reports, computed for all providers at once.

A booking counts once for every service row and tourist row it matches, so duplicates multiply the
totals. To avoid join fan-out, each side is pre-aggregated and the counts are multiplied. This also
mitigates skew: a service with a third of all bookings enters the join as a few rows or, when the
rows include full profiles, is spread across many tasks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tourmart.functions.provider_ids import is_provider_id
from tourmart.operators.joins import lookup_join
from tourmart.operators.ranking import count_desc_order, with_row_number
from tourmart.plans.reports.marketplace import (
    merge_collation_equal_groups,
    build_state_count_aggregates,
)
from tourmart.schemas import PROFILE_COLUMNS
from tourmart.sources.scratch import materialize

UNNAMED_PROVIDER = "Sin nombre"
DASHBOARD_COLUMNS = ("nombre_empresa", "total_servicios", "activos", "inactivos")

# (count column, label column) for the two reports that dashboards display as rankings.
RANKINGS = {
    "provider_bookings_by_service": ("total_reservas", "serviceName"),
    "provider_bookings_by_marital_status": ("total", "estadoCivil"),
}


def get_known_provider_ids(providers: DataFrame, services: DataFrame) -> DataFrame:
    """Return the distinct ids of providers that are registered or own a service."""
    provider_ids = providers.select("idProveedor").unionByName(
        services.select("idProveedor")
    )
    return provider_ids.filter(is_provider_id()).distinct()


def owners(services: DataFrame, *group_cols: str) -> DataFrame:
    """Count service rows as ``listings`` per service id, provider and ``group_cols``.

    The service id is aliased to ``_idServicio`` to match the join key in bookings.
    """
    return (
        services.filter(is_provider_id())
        .groupBy(col("serviceid").alias("_idServicio"), "idProveedor", *group_cols)
        .agg(count("*").alias("listings"))
    )


def visits(bookings: DataFrame) -> DataFrame:
    """Count bookings as ``visits`` per service and tourist.

    Joining profiles to these counts instead of raw bookings avoids a many-to-many row explosion
    when a tourist id, such as a guest account, is frequent in both tables.
    """
    booking_keys = bookings.select("_idServicio", "_idTurista").dropna()
    return booking_keys.groupBy(*booking_keys.columns).agg(count("*").alias("visits"))


def count_services_by_state(services: DataFrame) -> DataFrame:
    """Count total, active and inactive services for each provider with at least one service."""
    return (
        services.filter(is_provider_id())
        .groupBy("idProveedor")
        .agg(*build_state_count_aggregates())
    )


def dashboard(
    providers: DataFrame, services: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Return the company name and service counts per known provider, or per row of ``requests``.

    The name comes from the registration with the lowest row id, even if it is null. Only
    providers with no registration get the placeholder name.
    """
    registrations = (
        providers.filter(is_provider_id())
        .groupBy("idProveedor")
        .agg(F.min(struct("id", "nombre_empresa")).alias("registration"))
    )
    joined = registrations.join(
        count_services_by_state(services), "idProveedor", "full"
    )
    leading_cols = ["idProveedor"]
    if requests is not None:
        joined = lookup_join(requests, joined, "idProveedor", "left")
        leading_cols = requests.columns
    company_name = get_company_name(col("registration"))
    result = joined.withColumn("nombre_empresa", company_name).select(
        *leading_cols, *DASHBOARD_COLUMNS
    )
    return result.fillna(0, DASHBOARD_COLUMNS)


def get_company_name(registration: Column) -> Column:
    """Return the struct's company name, even if null, or a placeholder if the struct is null."""
    return when(registration.isNull(), UNNAMED_PROVIDER).otherwise(
        registration["nombre_empresa"]
    )


def count_services(provider_ids: DataFrame, services: DataFrame) -> DataFrame:
    """Count services for each provider in ``provider_ids``, regardless of status."""
    counts = services.groupBy("idProveedor").agg(count("*").alias("total"))
    return with_total(provider_ids, counts, "total_servicios")


def list_services(services: DataFrame) -> DataFrame:
    """List services that have a provider. ``id`` is the row id, not the id bookings reference."""
    return services.filter(is_provider_id()).select(
        "idProveedor", "id", "serviceName", "estado"
    )


def count_bookings_by(
    services: DataFrame, bookings: DataFrame, *group_cols: str
) -> DataFrame:
    """Count bookings by provider and ``group_cols`` (``serviceName`` or booking columns)."""
    booking_cols = [name for name in group_cols if name in bookings.columns]
    service_cols = [name for name in group_cols if name not in booking_cols]
    counts = bookings.groupBy("_idServicio", *booking_cols).agg(
        count("*").alias("total")
    )
    return aggregate_by_provider(counts, owners(services, *service_cols), *group_cols)


def count_bookings_by_tourist_columns(
    services: DataFrame, bookings: DataFrame, tourists: DataFrame, *group_cols: str
) -> DataFrame:
    """Count bookings by provider and tourist columns, excluding those with no matching tourist."""
    profile_bookings = _count_bookings_with_profiles(bookings, tourists, *group_cols)
    counts = profile_bookings.groupBy("_idServicio", *group_cols).agg(
        F.sum("total").alias("total")
    )
    return aggregate_by_provider(counts, owners(services), *group_cols)


def count_bookings_by_trait(
    services: DataFrame, bookings: DataFrame, tourists: DataFrame
) -> DataFrame:
    """Count bookings by provider, profile column name (``trait``) and ``value``.

    Equivalent to ``count_bookings_by_tourist_columns`` for each profile column. Rows are unpivoted
    after the provider join, so the join does not process a separate row per trait.
    """
    profile_bookings = _count_bookings_with_profiles(
        bookings, tourists, *PROFILE_COLUMNS
    )
    return (
        lookup_join(
            profile_bookings, owners(services), "_idServicio", skewed_like=bookings
        )
        .unpivot(
            ["idProveedor", "total", "listings"],
            list(PROFILE_COLUMNS),
            "trait",
            "value",
        )
        .groupBy("idProveedor", "trait", "value")
        .agg(F.sum(col("total") * col("listings")).alias("total"))
    )


def _count_bookings_with_profiles(
    bookings: DataFrame, tourists: DataFrame, *group_cols: str
) -> DataFrame:
    """Count bookings per service, tourist and distinct ``group_cols`` values of that tourist."""
    profile_counts = tourists.groupBy(
        col("idTurista").alias("_idTurista"), *group_cols
    ).agg(count("*").alias("profiles"))
    joined = lookup_join(
        visits(bookings), profile_counts, "_idTurista", skewed_like=bookings
    )
    total = col("visits") * col("profiles")
    return joined.select("_idServicio", *group_cols, total.alias("total"))


def aggregate_by_provider(
    counts: DataFrame, service_owners: DataFrame, *group_cols: str
) -> DataFrame:
    """Roll up per-service totals to provider level, using the output of ``owners``."""
    return (
        lookup_join(service_owners, counts, "_idServicio")
        .groupBy("idProveedor", *group_cols)
        .agg(F.sum(col("total") * col("listings")).alias("total"))
    )


def with_total(rows: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    """Add each provider's ``total`` from ``counts`` as column ``name``, defaulting to 0."""
    renamed_counts = counts.withColumnRenamed("total", name)
    return rows.join(renamed_counts, "idProveedor", "left").fillna(0, [name])


def ranked(counts: DataFrame, label_col: str) -> DataFrame:
    """Add a per-provider row number as ``place``, ordered by ``total`` descending."""
    ranked_counts = with_row_number(
        counts, ["idProveedor"], count_desc_order("total", label_col)
    )
    return ranked_counts.withColumn("place", col("place").cast("int"))


def all_reports(
    tables: Mapping[str, DataFrame], collation: str | None = None
) -> dict[str, DataFrame]:
    """Build all nine reports, unranked and keyed by name. They share two passes over bookings."""
    providers = tables["providers"]
    services = tables["services"]
    bookings = tables["bookings"]
    provider_ids = get_known_provider_ids(providers, services)
    booking_counts = materialize(
        count_bookings_by(services, bookings, "serviceName", "estado"), "booked"
    )
    trait_counts = materialize(
        count_bookings_by_trait(services, bookings, tables["tourists"]), "guests"
    )

    def sum_totals(
        counts: DataFrame, *group_cols: str, name: str = "total"
    ) -> DataFrame:
        exact_counts = counts.groupBy("idProveedor", *group_cols).agg(
            F.sum("total").alias("total")
        )
        return merge_collation_equal_groups(exact_counts, collation).withColumnRenamed(
            "total", name
        )

    def build_trait_report(trait: str) -> DataFrame:
        counts = trait_counts.filter(col("trait") == trait)
        return sum_totals(counts.withColumnRenamed("value", trait), trait)

    return {
        "provider_dashboard": dashboard(providers, services),
        "provider_service_count": count_services(provider_ids, services),
        "provider_service_list": list_services(services),
        "provider_booking_count": with_total(
            provider_ids, sum_totals(booking_counts), "total_reservas"
        ),
        "provider_bookings_by_service": sum_totals(
            booking_counts, "serviceName", name="total_reservas"
        ),
        "provider_bookings_by_status": sum_totals(booking_counts, "estado"),
        "provider_bookings_by_gender": build_trait_report("genero"),
        "provider_bookings_by_nationality": build_trait_report("pais"),
        "provider_bookings_by_marital_status": build_trait_report("estadoCivil"),
    }
