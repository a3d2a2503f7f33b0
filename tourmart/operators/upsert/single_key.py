"""Upsert on a single key column: compact the log to one change per key, then join once."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, struct, when

from tourmart.functions.stamps import latest_non_null
from tourmart.operators.joins import lookup_join
from tourmart.operators.reshape import union_all
from tourmart.operators.sizing import fits_broadcast


class Upserted(NamedTuple):
    """The merged table, and the ``seq`` of each keyed change that inserted a row."""

    table: DataFrame
    inserts: DataFrame


def upsert(table: DataFrame, changes: DataFrame, key: str) -> Upserted:
    """Merge ``changes`` into ``table`` on ``key``, keeping the latest non-null value per column."""
    net = net_changes(
        changes, key, [name for name in table.columns if name in changes.columns]
    )
    unmatched = find_unmatched_changes(table, net, key)
    merged = union_all(
        [partial_update(table, net, key), unmatched, keyless(changes, key)]
    )
    return Upserted(
        merged.select(*table.columns), unmatched.select(col("first_seq").alias("seq"))
    )


def net_changes(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compact the changes into one net change per non-null key, with their ``first_seq``.

    Each task partially aggregates its rows before the shuffle, so hot keys do not cause skew.
    """
    values = (latest_non_null(name).alias(name) for name in columns if name != key)
    keyed = changes.filter(col(key).isNotNull())
    return keyed.groupBy(key).agg(*values, F.min("seq").alias("first_seq"))


def partial_update(
    table: DataFrame, net: DataFrame, key: str, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Update rows with the non-null values of their key's net change, without inserting rows."""
    update_columns = [
        name for name in table.columns if name in net.columns and name != key
    ]
    if not update_columns:
        return table
    updates = net.select(key, struct(*update_columns).alias("_new"))
    joined = lookup_join(table, updates, key, "left", skewed_like)
    values = {name: coalesce(col("_new")[name], name) for name in update_columns}
    return joined.withColumns(values).select(*table.columns)


def stored_counts(table: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Count ``table`` rows per key as ``stored_rows``, covering at least ``lookup_keys``.

    A small batch of changes is broadcast to filter the table scan, so only matches are shuffled.
    """
    keys = table.select(key).dropna()
    if fits_broadcast(lookup_keys.select(key)):
        keys = keys.join(broadcast(lookup_keys.select(key)), key, "left_semi")
    return keys.groupBy(key).agg(count("*").alias("stored_rows"))


def find_unmatched_changes(table: DataFrame, net: DataFrame, key: str) -> DataFrame:
    """Return the net changes whose key matches no row in ``table``."""
    return net.join(stored_counts(table, net, key), key, "left_anti")


def keyless(changes: DataFrame, key: str) -> DataFrame:
    """Return the deduplicated changes in which ``key`` is null."""
    return deduplicate_changes(changes.filter(col(key).isNull()))


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Drop duplicate deliveries. Duplicates are equal in every column, so any one can be kept."""
    return changes.distinct()


def outcome(has_key: Column, is_insert: Column, has_other_values: Column) -> Column:
    """Classify a change as ``append``, ``insert``, ``update`` or ``noop`` (a key-only match)."""
    return (
        when(~has_key, "append")
        .when(is_insert, "insert")
        .when(has_other_values, "update")
        .otherwise("noop")
    )
