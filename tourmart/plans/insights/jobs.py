"""Entry points for the analyses of interests, bookings and audiences."""

from pyspark.sql import DataFrame, SparkSession

from tourmart.operators.sizing import limit_task_size
from tourmart.plans.ingest import preferences
from tourmart.plans.insights import audiences, bookings, estimates, interests
from tourmart.sources.scratch import keeps_only_result, materialize
from tourmart.sources.tables import read_table, read_tables


def interest_item_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count individual interests across searches and declarations."""
    return interests.count_item_demand(
        **read_tables(spark, tables_dir, "searches", "interests")
    )


@keeps_only_result
def interest_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine association rules between searched interests, with one or two antecedent items."""
    return interests.mine_association_rules(read_table(spark, tables_dir, "searches"))


def booking_demographics_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bookings by every combination of booking status, gender, country and marital status."""
    return bookings.demographics_cube(
        **read_tables(spark, tables_dir, "bookings", "tourists")
    )


def top_services_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the five most-booked services per tourist country."""
    tables = read_tables(spark, tables_dir, "bookings", "tourists", "services")
    return bookings.top_services_per_country(**tables)


def idle_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List active services with no uncancelled bookings, which the booking reports omit."""
    return bookings.find_idle_services(
        **read_tables(spark, tables_dir, "services", "bookings")
    )


@keeps_only_result
def provider_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare providers by bookings, cancellations and returning guests."""
    tables = read_tables(spark, tables_dir, "services", "bookings")
    with limit_task_size(*tables.values()):
        return materialize(bookings.scorecard(**tables), "scorecard")


@keeps_only_result
def preference_supply_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare tourist demand with service supply for each preference."""
    messages = read_table(spark, tables_dir, "messages")
    return bookings.preference_supply_demand(
        preferences.tourist_links(messages),
        preferences.service_links(messages),
        **read_tables(spark, tables_dir, "services", "bookings"),
    )


@keeps_only_result
def services_booked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each service's top five co-booked services with at least three shared guests."""
    return audiences.find_co_booked_services(read_table(spark, tables_dir, "bookings"))


@keeps_only_result
def similar_service_audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find services with high guest overlap: close competitors or candidates for bundling."""
    return audiences.find_similar_audiences(read_table(spark, tables_dir, "bookings"))


@keeps_only_result
def service_walk_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score services by centrality in the tourist-service graph, rather than by booking counts."""
    return audiences.compute_service_centrality(
        read_table(spark, tables_dir, "bookings")
    )


def approx_provider_guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct guests per provider and across all providers."""
    return estimates.estimate_provider_guests(
        **read_tables(spark, tables_dir, "services", "bookings")
    )


def approx_frequent_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the most frequently searched interest strings without counting every distinct value."""
    return estimates.find_frequent_interests(read_table(spark, tables_dir, "searches"))


def approx_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and tail delivery latency of each queue."""
    return estimates.estimate_delivery_lag(read_table(spark, tables_dir, "messages"))
