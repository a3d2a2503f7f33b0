"""Prune the rows that need no ordered processing, which is usually most of the table.

A key value is *referenced* if some change is keyed on it. Only rows with a referenced value are
*reachable*, since the first change to match a row must match one of its stored values.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tourmart.functions.stamps import any_non_null
from tourmart.operators.joins import (
    lookup_join,
    build_pushdown_filter,
    split_by_bloom_filter,
)
from tourmart.operators.sizing import fits_broadcast, has_small_input
from tourmart.sources.scratch import materialize


def find_reachable_rows(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return reachable rows, with a ``named`` struct of their key values (null if unreferenced)."""
    return _with_referenced_keys(table, changes, keys).filter(_any_key_referenced(keys))


def split_by_reachability(
    table: DataFrame, changes: DataFrame, keys: Sequence[str], broadcast: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into reachable rows, as in ``find_reachable_rows``, and unreachable rows."""
    flagged = _with_referenced_keys(table, changes, keys, broadcast)
    # Both outputs recompute the joins, which is cheaper than materializing only without a shuffle.
    if not (broadcast and all(fits_broadcast(changes.select(key)) for key in keys)):
        flagged = materialize(flagged, "flagged-rows")
    return flagged.filter(_any_key_referenced(keys)), flagged.filter(
        ~_any_key_referenced(keys)
    ).drop("named")


def fetch_reachable(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialize the rows reachable by stored changes, pushing down filters to limit the scan."""
    filters = (
        build_pushdown_filter(changes.filter(col("key_name") == key), key)
        for key in keys
    )
    candidates = table.filter(reduce(operator.or_, filters))
    return materialize(
        find_reachable_rows(candidates, changes, keys).drop("named"), "reachable-rows"
    )


def prefilter_reachable(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into candidate rows that stored changes may match, and unreachable rows.

    If the changes are too large to broadcast, only the candidates then need to be shuffled.
    """
    can_broadcast = all(fits_broadcast(changes.select(key)) for key in keys)
    if can_broadcast or has_small_input(table) or not set(keys) <= set(table.columns):
        return table, table.limit(0)
    referenced = (when(col("key_name") == key, col(key)).alias(key) for key in keys)
    candidates, unreachable = split_by_bloom_filter(
        table, materialize(changes.select(*referenced), "named-values")
    )
    return materialize(candidates, "sifted-rows"), unreachable


def _with_referenced_keys(
    table: DataFrame, changes: DataFrame, keys: Sequence[str], broadcast: bool = True
) -> DataFrame:
    flagged = table
    for key in keys:
        values = changes.filter(col("key_name") == key).select(key).distinct()
        lookup = values.withColumn(f"_named_{key}", lit(True))
        flagged = lookup_join(
            flagged, lookup, key, "left", skewed_like=table, broadcast=broadcast
        )
    referenced = (when(col(f"_named_{key}"), col(key)).alias(key) for key in keys)
    return flagged.select(*table.columns, struct(*referenced).alias("named"))


def _any_key_referenced(keys: Sequence[str]) -> Column:
    return any_non_null(*(f"named.{key}" for key in keys))
