"""The ten marketplace-wide reports.

Counts are row counts, not distinct counts: duplicates are included, null forms its own group, and
an interest list is treated as a single string. Strings are compared exactly unless a report is
given a ``collation``: either a Spark collation, such as ``UNICODE_CI_AI``, or ``FOLDED``, which
ignores only case and accents.
"""

import inspect
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, count_if, lit, struct

from tourmart.functions.text import folded
from tourmart.operators.joins import lookup_join
from tourmart.operators.ranking import count_desc_order
from tourmart.schemas import ACTIVE, INACTIVE

FOLDED = "FOLDED"
ALL_PROVIDERS = "Todos"
TOP_SEARCHES = 10
TOP_PROVIDERS = 5


def build_state_count_aggregates() -> list[Column]:
    """Build total, active and inactive service counts. Other statuses count only in the total."""
    return [
        count("*").alias("total_servicios"),
        count_if(col("estado") == ACTIVE).alias("activos"),
        count_if(col("estado") == INACTIVE).alias("inactivos"),
    ]


def count_by(
    df: DataFrame, *group_cols: str, collation: str | None = None
) -> DataFrame:
    """Count rows as ``total``, grouped by the given string columns."""
    exact_counts = df.groupBy(*group_cols).agg(count("*").alias("total"))
    return merge_collation_equal_groups(exact_counts, collation)


def merge_collation_equal_groups(counts: DataFrame, collation: str | None) -> DataFrame:
    """Merge groups that are equal under ``collation``, keeping the spelling that sorts first.

    Collation-aware comparison is slow, so it runs on pre-aggregated counts instead of raw rows.
    """
    if collation is None:
        return counts
    group_dtypes = dict(counts.drop("total").dtypes)
    collation_key = (
        folded if collation == FOLDED else partial(collate, collation=collation)
    )
    keys = (
        collation_key(name) if group_dtypes[name] == "string" else name
        for name in group_dtypes
    )
    return (
        counts.groupBy(*keys)
        .agg(
            F.min(struct(*group_dtypes)).alias("spelling"),
            F.sum("total").alias("total"),
        )
        .select("spelling.*", "total")
    )


def admin_dashboard(services: DataFrame) -> DataFrame:
    """Return one row of marketplace-wide service counts in the provider dashboard format."""
    return services.agg(
        lit(ALL_PROVIDERS).alias("nombre_empresa"), *build_state_count_aggregates()
    )


def preferences_by_profile(
    searches: DataFrame, collation: str | None = None
) -> DataFrame:
    """Count searches by gender, marital status and interests."""
    return count_by(searches, "genero", "estadoCivil", "intereses", collation=collation)


def interests_by_country(
    interests: DataFrame, collation: str | None = None
) -> DataFrame:
    """Count interest records by country and interests."""
    return count_by(interests, "pais", "intereses", collation=collation)


def providers_by_company(
    providers: DataFrame, collation: str | None = None
) -> DataFrame:
    """Count registrations by company name, regardless of their ids."""
    return count_by(providers, "nombre_empresa", collation=collation)


def tourist_count(tourists: DataFrame) -> DataFrame:
    """Return one row with the profile count, which can exceed the number of distinct tourists."""
    return count_by(tourists)


def tourists_by_gender(tourists: DataFrame, collation: str | None = None) -> DataFrame:
    """Count tourist profiles by gender."""
    return count_by(tourists, "genero", collation=collation)


def tourists_by_nationality(
    tourists: DataFrame, collation: str | None = None
) -> DataFrame:
    """Return each country as ``name`` and its profile count as ``value``."""
    return count_by(tourists, "pais", collation=collation).toDF("name", "value")


def top_requested_services(
    searches: DataFrame, collation: str | None = None
) -> DataFrame:
    """Return the most searched interest strings, ordered by ``total`` descending."""
    counts = count_by(searches, "intereses", collation=collation)
    return counts.orderBy(*count_desc_order("total", "intereses")).limit(TOP_SEARCHES)


def top_active_providers(
    providers: DataFrame, services: DataFrame, collation: str | None = None
) -> DataFrame:
    """Return the company names with the most active services, ordered by ``total`` descending.

    Unlike the provider dashboards, this joins services to providers on the provider's row id.
    """
    active = services.filter(col("estado") == ACTIVE)
    service_counts = active.groupBy(col("idProveedor").alias("id")).agg(
        count("*").alias("offers")
    )
    registration_counts = providers.groupBy("id", "nombre_empresa").agg(
        count("*").alias("registrations")
    )
    counts = (
        lookup_join(registration_counts, service_counts, "id")
        .groupBy("nombre_empresa")
        .agg(F.sum(col("offers") * col("registrations")).alias("total"))
    )
    order = count_desc_order("total", "nombre_empresa")
    return (
        merge_collation_equal_groups(counts, collation)
        .orderBy(*order)
        .limit(TOP_PROVIDERS)
    )


def bookings_with_service(bookings: DataFrame, services: DataFrame) -> DataFrame:
    """Left join service names onto bookings. A booking repeats for each matching service row."""
    service_names = services.select(
        col("serviceid").alias("_idServicio"), "serviceName"
    )
    joined = lookup_join(bookings, service_names, "_idServicio", "left")
    return joined.select(*bookings.columns, "serviceName")


REPORTS = {
    builder.__name__: builder
    for builder in (
        admin_dashboard,
        preferences_by_profile,
        interests_by_country,
        providers_by_company,
        tourist_count,
        tourists_by_gender,
        top_requested_services,
        top_active_providers,
        tourists_by_nationality,
        bookings_with_service,
    )
}


def report(
    tables: Mapping[str, DataFrame], name: str, collation: str | None = None
) -> DataFrame:
    """Build a report from ``REPORTS``, passing only the tables named in its signature."""
    builder = REPORTS[name]
    params = inspect.signature(builder).parameters
    return builder(
        *(collation if param == "collation" else tables[param] for param in params)
    )


def all_reports(
    tables: Mapping[str, DataFrame], collation: str | None = None
) -> dict[str, DataFrame]:
    """Build all ten reports from the six stored tables, keyed by report name."""
    return {name: report(tables, name, collation) for name in REPORTS}
