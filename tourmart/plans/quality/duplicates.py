"""Deduplication and entity resolution for tourists and providers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, struct, when

from tourmart.functions.text import normalized
from tourmart.operators.components import connected_components
from tourmart.operators.joins import lookup_join
from tourmart.operators.typos import find_one_edit_pairs
from tourmart.schemas import PROFILE_COLUMNS


def merge_profiles(tourists: DataFrame) -> DataFrame:
    """Deduplicate profiles by tourist id, taking the most frequent non-null value of each column.

    Ties resolve to the lowest value. The mode is used because nothing identifies the latest row.
    """
    value, frequency = col("value"), col("count")

    def for_column(column: str, expr: Column) -> Column:
        return when((col("column") == column) & value.isNotNull(), expr)

    def get_mode(column: str) -> Column:
        return F.min(for_column(column, struct(-frequency, value)))["value"].alias(
            column
        )

    max_distinct = greatest(
        *(count(for_column(column, value)) for column in PROFILE_COLUMNS)
    )
    return (
        tourists.filter(col("idTurista").isNotNull())
        .unpivot("idTurista", list(PROFILE_COLUMNS), "column", "value")
        .groupBy("idTurista", "column", "value")
        .count()
        .groupBy("idTurista")
        .agg(
            *map(get_mode, PROFILE_COLUMNS),
            F.sum(when(col("column") == PROFILE_COLUMNS[0], frequency)).alias(
                "source_rows"
            ),
            (max_distinct > 1).alias("conflicting"),
        )
    )


def find_similar_names(providers: DataFrame) -> DataFrame:
    """Return pairs of normalized company names at edit distance 1, with each name's row count."""
    names = providers.groupBy(normalized("nombre_empresa").alias("name")).count()
    names = names.filter(col("name") != "")
    return (
        find_one_edit_pairs(names.select("name"))
        .toDF("name_a", "name_b")
        .join(names.toDF("name_a", "rows_a"), "name_a")
        .join(names.toDF("name_b", "rows_b"), "name_b")
        .select("name_a", "name_b", "rows_a", "rows_b")
    )


def resolve_provider_identities(providers: DataFrame) -> DataFrame:
    """Group provider ids connected by shared login accounts, using the lowest as the group id."""
    logins = providers.select("idProveedor", "usuarios_id").dropna()
    # Linking each provider to the account's lowest provider id connects them with one edge each.
    min_providers = logins.groupBy("usuarios_id").agg(
        F.min("idProveedor").alias("first_user")
    )
    edges = lookup_join(logins, min_providers, "usuarios_id").select(
        "idProveedor", "first_user"
    )
    non_root_nodes = connected_components(edges).toDF("idProveedor", "group_id")

    sizes = non_root_nodes.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    grouped = (
        providers.select("idProveedor")
        .dropna()
        .distinct()
        .join(non_root_nodes, "idProveedor", "left")
        .withColumn("group_id", coalesce("group_id", "idProveedor"))
    )
    with_sizes = lookup_join(grouped, sizes, "group_id", "left").fillna(
        1, ["group_size"]
    )
    return with_sizes.select("idProveedor", "group_id", "group_size")
