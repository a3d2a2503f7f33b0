"""Booking demographics and comparative metrics for providers and services."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, grouping_id, lit

from tourmart.functions.text import normalized
from tourmart.operators.joins import lookup_join
from tourmart.operators.ranking import count_desc_order, top_per_group
from tourmart.operators.reshape import union_all
from tourmart.plans.reports.provider import owners, visits
from tourmart.schemas import ACTIVE, CANCELLED, PROFILE_COLUMNS
from tourmart.sources.scratch import materialize

TOP_PER_COUNTRY = 5


def is_cancelled() -> Column:
    """Return whether a booking's status is cancelled, ignoring case and padding. Never null."""
    return normalized("estado").eqNullSafe(CANCELLED)


def _count_per_service(bookings: DataFrame) -> DataFrame:
    counts = count("*").alias("booked"), count_if(is_cancelled()).alias("cancelled")
    return bookings.groupBy("_idServicio").agg(*counts)


def demographics_cube(bookings: DataFrame, tourists: DataFrame) -> DataFrame:
    """Cube booking counts by status and tourist profile; ``rolled_up`` is the grouping id.

    Pre-aggregating at the finest grain leaves few rows to expand into the 16 grouping sets.
    """
    dimensions = ["estado", *PROFILE_COLUMNS]
    booking_counts = bookings.groupBy(
        col("_idTurista").alias("idTurista"), "estado"
    ).count()
    profiles = tourists.groupBy("idTurista", *PROFILE_COLUMNS).agg(
        count("*").alias("profiles")
    )
    return (
        booking_counts.join(profiles, "idTurista")
        .groupBy(*dimensions)
        .agg(F.sum(col("count") * col("profiles")).alias("total"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"), F.sum("total").alias("total")
        )
        .select("rolled_up", *dimensions, "total")
    )


def top_services_per_country(
    bookings: DataFrame,
    tourists: DataFrame,
    services: DataFrame,
    places: int = TOP_PER_COUNTRY,
) -> DataFrame:
    """Return the most-booked services per tourist country, excluding ids not in ``services``."""
    countries = (
        tourists.select(col("idTurista").alias("_idTurista"), "pais")
        .dropna()
        .distinct()
    )
    service_names = services.groupBy("serviceid").agg(
        F.min("serviceName").alias("serviceName")
    )
    counts = (
        lookup_join(visits(bookings), countries, "_idTurista", skewed_like=bookings)
        .groupBy("pais", col("_idServicio").alias("serviceid"))
        .agg(F.sum("visits").alias("total"))
        .join(service_names, "serviceid")
    )
    top_services = top_per_group(
        counts, ["pais"], count_desc_order("total", "serviceid"), places
    )
    return top_services.select("pais", "place", "serviceid", "serviceName", "total")


def find_idle_services(services: DataFrame, bookings: DataFrame) -> DataFrame:
    """Find active services with no bookings or only cancelled bookings."""
    active_services = (
        services.filter((col("estado") == ACTIVE) & col("serviceid").isNotNull())
        .groupBy("serviceid")
        .agg(*(F.min(name).alias(name) for name in ("idProveedor", "serviceName")))
    )
    booking_counts = _count_per_service(bookings).withColumnRenamed(
        "_idServicio", "serviceid"
    )
    return (
        active_services.join(booking_counts, "serviceid", "left")
        .fillna(0, ["booked", "cancelled"])
        .filter(col("booked") == col("cancelled"))
        .drop("booked")
    )


def scorecard(services: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute booking volume, cancellation rate, guest counts and top-service share per provider.

    Duplicate service listings do not inflate the counts.
    """
    service_owners = owners(services).drop("listings")
    volumes = materialize(
        lookup_join(service_owners, _count_per_service(bookings), "_idServicio")
        .groupBy("idProveedor")
        .agg(
            F.sum("booked").alias("reservas"),
            (F.sum("cancelled") / F.sum("booked")).alias("cancel_rate"),
            (F.max("booked") / F.sum("booked")).alias("top_service_share"),
        ),
        "volumes",
    )
    guest_counts = (
        lookup_join(
            bookings.select("_idServicio", "_idTurista").dropna(),
            service_owners,
            "_idServicio",
        )
        .groupBy("idProveedor", "_idTurista")
        .count()
        .groupBy("idProveedor")
        .agg(
            count("*").alias("guests"),
            count_if(col("count") > 1).alias("returning_guests"),
        )
    )
    # Rank distinct volumes instead of providers to keep the unpartitioned window small:
    # n bookings yield fewer than sqrt(2n) distinct volumes.
    cumulative_count = F.sum("count").over(Window.orderBy(desc("reservas")))
    ranks = volumes.groupBy("reservas").count()
    ranks = ranks.select(
        "reservas", (cumulative_count - col("count") + 1).alias("volume_rank")
    )
    return (
        lookup_join(volumes, ranks, "reservas")
        .join(guest_counts, "idProveedor", "left")
        .fillna(0, ["guests", "returning_guests"])
        .select(
            "idProveedor",
            "reservas",
            "cancel_rate",
            "guests",
            "returning_guests",
            "top_service_share",
            "volume_rank",
        )
    )


def preference_supply_demand(
    tourist_links: DataFrame,
    service_links: DataFrame,
    services: DataFrame,
    bookings: DataFrame,
) -> DataFrame:
    """Count the interested tourists and the matching services for each preference.

    ``served`` counts the interested tourists who booked a matching service.
    """
    preference_key = "_idPreferencias"
    demand = materialize(
        tourist_links.select(preference_key, "_idTurista").dropna().distinct(), "wants"
    )
    supply = materialize(
        service_links.select(preference_key, "_idServicio").dropna().distinct(),
        "offers",
    )
    active_services = (
        services.filter(col("estado") == ACTIVE).select("serviceid").toDF("_idServicio")
    )
    interested_tourists = demand.select("_idTurista").distinct()
    booked_preferences = (
        bookings.select("_idServicio", "_idTurista")
        .transform(lookup_join, interested_tourists, "_idTurista", "left_semi")
        .transform(lookup_join, supply, "_idServicio", skewed_like=bookings)
        .select(*demand.columns)
        .distinct()
    )
    rows_by_metric = {
        "wanted_by": demand,
        "offered_by": supply,
        "active_offers": supply.join(
            active_services.distinct(), "_idServicio", "left_semi"
        ),
        "served": booked_preferences.join(demand, demand.columns, "left_semi"),
    }
    return (
        union_all(
            df.select(preference_key, lit(True).alias(name))
            for name, df in rows_by_metric.items()
        )
        .groupBy(preference_key)
        .agg(*(count(name).alias(name) for name in rows_by_metric))
    )
