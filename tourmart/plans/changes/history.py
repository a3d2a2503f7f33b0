"""Reconstruct the history that upserts overwrite, using the change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tourmart.functions.stamps import value_with_seq
from tourmart.functions.text import normalized
from tourmart.operators.timeline import Timeline, after, before, up_to
from tourmart.operators.upsert.single_key import deduplicate_changes


def build_version_history(
    changes: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history: numbered versions per key, each with its valid ``seq`` range."""
    keyed = changes.filter(col(key).isNotNull()).select("seq", key, *value_columns)
    timeline = Timeline.of(keyed)
    previous_values = {
        f"earlier_{name}": before(F.max, value_with_seq(name)) for name in value_columns
    }
    windowed = timeline.scan(
        deduplicate_changes(keyed),
        [key],
        previous_values | {"earlier": before(F.max, "seq")},
    )

    is_new_version = col("earlier").isNull()
    state = {}
    for name in value_columns:
        previous = col(f"earlier_{name}.value")
        state[name] = coalesce(name, previous)
        is_new_version |= ~state[name].eqNullSafe(previous)
    versions = (
        windowed.filter(is_new_version)
        .withColumns(state)
        .select("seq", key, *value_columns)
    )

    version_aggs = {"version_no": up_to(F.sum, lit(1)), "to_seq": after(F.min, "seq")}
    return timeline.scan(versions, [key], version_aggs).select(
        key,
        col("version_no").cast("int"),
        *value_columns,
        col("seq").alias("from_seq"),
        "to_seq",
    )


def count_state_transitions(booking_patches: DataFrame) -> DataFrame:
    """Count the occurrences and distinct bookings for each state transition.

    A booking's first state counts as a transition from null.
    """
    states = booking_patches.select(
        "seq", "id", normalized("estado").alias("to_state")
    ).dropna()
    previous = {"previous": before(F.max, value_with_seq("to_state"))}
    return (
        Timeline.of(states)
        .scan(deduplicate_changes(states), ["id"], previous)
        .withColumn("from_state", col("previous.value"))
        .filter(~col("to_state").eqNullSafe(col("from_state")))
        .groupBy("from_state", "to_state")
        .agg(count("*").alias("moves"), count_distinct("id").alias("booking_count"))
    )
