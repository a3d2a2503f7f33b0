"""Referential integrity checks, and the impact of violations on the reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from tourmart.operators.joins import lookup_join
from tourmart.operators.reshape import union_with_label, union_all
from tourmart.plans.reports.provider import owners, count_services_by_state

# Each entry is ((child table, column), (parent table, column)).
FOREIGN_KEYS = {
    "booking_service": (("bookings", "_idServicio"), ("services", "serviceid")),
    "booking_tourist": (("bookings", "_idTurista"), ("tourists", "idTurista")),
    "service_provider_row": (("services", "idProveedor"), ("providers", "id")),
    "service_provider": (("services", "idProveedor"), ("providers", "idProveedor")),
}


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per foreign key, count child rows with a null key or with zero, one or multiple parents."""

    def select_keys(table: str, column: str, role: str) -> DataFrame:
        return tables[table].select(col(column).alias("value"), lit(True).alias(role))

    def count_child_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("children"))), lit(0))

    def check_key(child: tuple[str, str], parent: tuple[str, str]) -> DataFrame:
        parent_count = when(col("value").isNotNull(), col("parents"))
        return (
            union_all([select_keys(*child, "child"), select_keys(*parent, "parent")])
            .groupBy("value")
            .agg(count("child").alias("children"), count("parent").alias("parents"))
            .agg(
                count_child_rows(parent_count.isNull()).alias("null_rows"),
                count_child_rows(parent_count == 0).alias("orphan_rows"),
                count_child_rows(parent_count == 1).alias("matched_rows"),
                count_child_rows(parent_count > 1).alias("ambiguous_rows"),
                count_if(parent_count == 0).alias("orphan_values"),
            )
        )

    return union_with_label(
        {name: check_key(*fk) for name, fk in FOREIGN_KEYS.items()}, "link_name"
    )


def booking_fanout(
    services: DataFrame, bookings: DataFrame, tourists: DataFrame
) -> DataFrame:
    """Per provider, count bookings, those ``dropped`` (no profile) and ``extra`` fan-out rows."""
    profile_counts = tourists.groupBy(col("idTurista").alias("_idTurista")).count()
    match_count = coalesce("count", lit(0))
    metrics = {
        "total_reservas": lit(1),
        "dropped": (match_count == 0).cast("int"),
        "extra": greatest(match_count - 1, lit(0)),
        "guest_rows": match_count,
    }
    per_service = (
        lookup_join(
            bookings.select("_idServicio", "_idTurista"),
            profile_counts,
            "_idTurista",
            "left",
        )
        .groupBy("_idServicio")
        .agg(*(F.sum(expr).alias(name) for name, expr in metrics.items()))
    )
    return (
        lookup_join(owners(services), per_service, "_idServicio")
        .groupBy("idProveedor")
        .agg(*(F.sum(col(name) * col("listings")).alias(name) for name in metrics))
    )


def provider_id_mismatch(providers: DataFrame, services: DataFrame) -> DataFrame:
    """Find service owners whose company names differ when joined on ``idProveedor`` vs. ``id``."""
    views = {"dashboard": "idProveedor", "ranking": "id"}
    named = providers.filter(col("nombre_empresa").isNotNull())
    names_by_view = union_all(
        named.select(
            col(join_key).alias("idProveedor"), "nombre_empresa", lit(True).alias(view)
        )
        for view, join_key in views.items()
    )
    name_sets = (
        names_by_view.groupBy("idProveedor", "nombre_empresa")
        .agg(*(bool_or(view).alias(view) for view in views))
        .groupBy("idProveedor")
        .agg(
            *(
                F.min(when(col(v), col("nombre_empresa"))).alias(f"{v}_name")
                for v in views
            ),
            *(count(view).alias(f"{view}_names") for view in views),
            count("*").alias("all_names"),
        )
    )
    active_counts = count_services_by_state(services).select("idProveedor", "activos")
    is_mismatch = least("dashboard_names", "ranking_names") < col("all_names")
    return (
        name_sets.filter(is_mismatch)
        .drop("all_names")
        .join(active_counts, "idProveedor")
    )
