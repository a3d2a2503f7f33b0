"""Upsert in which each change specifies its own join key column.

A change can update the key value that a later change matches on, so compacting the log per key
would be incorrect. The log's structure determines which of three exact strategies is cheapest:

- The key column switches a few times: one single-key pass per key run (consecutive changes with
  the same key column), in ``stretches``.
- It switches often, and the key columns can be ranked so that a change only updates keys ranked
  below its own: a fixed number of passes, in ``ranked``.
- Key columns have cyclic dependencies, or all dependent rows and changes fit in one task: the
  changes are replayed in order per connected component, in ``cyclic``.
"""

from collections.abc import Sequence
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, mode, struct, when

from tourmart.operators.joins import lookup_join
from tourmart.operators.reshape import union_all
from tourmart.operators.upsert import cyclic, ranked, stretches
from tourmart.operators.upsert.reach import find_reachable_rows
from tourmart.operators.upsert.single_key import (
    Upserted,
    keyless,
    net_changes,
    deduplicate_changes,
    stored_counts,
    upsert,
)
from tourmart.operators.upsert.stays import ORIGIN_COLUMN, KeyedLog
from tourmart.sources.scratch import materialize

# Up to this many key runs, one pass per run is cheaper than tracing rows through the log.
MAX_KEY_RUNS = 12


def first_supplied_key(keys: Sequence[str]) -> Column:
    """Return the ``key_name`` for typed changes: the name of the first non-null key column."""
    return coalesce(*(when(col(key).isNotNull(), lit(key)) for key in keys))


def upsert_mixed_keys(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> Upserted:
    """Upsert changes that contain ``seq``, ``key_name`` and all columns of ``table``.

    ``key_name`` is one of ``keys``, or null for a change without a key.
    """
    keyed = changes.filter(col("key_name").isNotNull()).select(
        "seq", "key_name", *table.columns
    )
    merged, inserts = _merge_keyed(table, keyed, keys)
    # A change without a key has no key value either, so no later change can match its row.
    appended = keyless(changes, "key_name").select(*table.columns)
    return Upserted(merged.unionByName(appended), inserts)


def _merge_keyed(table: DataFrame, keyed: DataFrame, keys: Sequence[str]) -> Upserted:
    if len(keys) == 1:
        return upsert(table, keyed, keys[0])

    key_pattern = struct("key_name", *(col(key).isNotNull().alias(key) for key in keys))
    key_patterns, main_key = keyed.agg(
        collect_set(key_pattern), mode("key_name")
    ).first()
    used_keys = [
        key for key in keys if any(pattern.key_name == key for pattern in key_patterns)
    ]
    if len(used_keys) <= 1:
        return upsert(table, keyed, main_key or keys[0])

    run_starts = stretches.find_key_run_starts(keyed, MAX_KEY_RUNS + 1)
    if len(run_starts) <= MAX_KEY_RUNS:
        return stretches.merge(table, keyed, run_starts)
    ranking = (
        _sort_keys_topologically(used_keys, key_patterns)
        if len(used_keys) <= ranked.MAX_KEYS
        else None
    )
    return _merge_by_tracing(
        table, keyed, ranking or used_keys, main_key, is_ranked=bool(ranking)
    )


def _merge_by_tracing(
    table: DataFrame,
    keyed: DataFrame,
    keys: Sequence[str],
    main_key: str,
    is_ranked: bool,
) -> Upserted:
    """Compute each row's updates from its key columns alone, then join them back to the table.

    A row is *near* if a change is keyed on one of its secondary keys (any but ``main_key``), and
    *far* otherwise. A ``main_key`` value is *dependent* (the ``entangled`` column) if it occurs in
    a near row, or in a change that also has a referenced secondary key value. Changes on all other
    ``main_key`` values are compacted as in a single-key upsert; only the rest are traced.
    """
    secondary_keys = [key for key in keys if key != main_key]
    main_changes = keyed.filter(col("key_name") == main_key)
    near_keys = (
        find_reachable_rows(table.select(*keys), keyed, secondary_keys)
        .groupBy(*keys, "named")
        .count()
    )
    near_keys = materialize(near_keys, "near-keys")
    linked_keys = find_reachable_rows(keyed.select(*keys), keyed, secondary_keys)
    dependent_keys = materialize(
        near_keys.select(main_key).union(linked_keys.select(main_key)).distinct(),
        "entangled",
    )

    net = net_changes(main_changes, main_key, table.columns)
    net = net.join(stored_counts(table, main_changes, main_key), main_key, "left")
    net = materialize(
        net.join(dependent_keys.withColumn("entangled", lit(True)), main_key, "left"),
        "net",
    )
    independent = net.filter(col("entangled").isNull())
    new_rows = independent.filter(col("stored_rows").isNull()).withColumnRenamed(
        "first_seq", "seq"
    )

    changes = keyed.filter(col("key_name") != main_key).unionByName(
        lookup_join(main_changes, dependent_keys, main_key, "left_semi")
    )
    log = KeyedLog.of(deduplicate_changes(changes), keys)
    rows = log.with_tracks(
        _build_proxy_rows(table, near_keys, net.filter("entangled"), keys, main_key)
    )
    merge_fn = (
        ranked.merge
        if is_ranked and not cyclic.fits_one_task(rows, log)
        else cyclic.merge
    )
    traced, inserts = merge_fn(rows, log)
    traced = materialize(traced, "traced-rows")

    origin = col(ORIGIN_COLUMN)
    values = struct(*table.columns)
    near_updates = (
        traced.filter(origin["is_near"])
        .select(origin["keys"], values)
        .toDF("_keys", "_near")
    )
    far_updates = independent.select(main_key, values.alias("_far")).union(
        traced.filter(~origin["is_near"]).select(origin["keys"][main_key], values)
    )
    target = table.withColumn("_keys", struct(*keys))
    joined = lookup_join(target, near_updates, "_keys", "left")
    joined = lookup_join(joined, far_updates, main_key, "left", skewed_like=table)
    new_values = coalesce("_near", "_far")
    updated = joined.withColumns(
        {name: coalesce(new_values[name], name) for name in table.columns}
    )
    parts = updated, traced.filter(origin.isNull()), new_rows
    return Upserted(
        union_all(part.select(*table.columns) for part in parts),
        inserts.unionByName(new_rows.select("seq")),
    )


def _build_proxy_rows(
    table: DataFrame,
    near_keys: DataFrame,
    dependent_changes: DataFrame,
    keys: Sequence[str],
    main_key: str,
) -> DataFrame:
    """Build proxy rows with only referenced key values, to trace in place of the stored rows.

    There is one proxy per key combination among the near rows, and one for the far rows of each
    key value in ``dependent_changes``. After tracing, each proxy also holds its updated values.
    """
    near_counts = near_keys.groupBy(main_key).agg(F.sum("count").alias("near_rows"))
    far_keys = dependent_changes.join(near_counts, main_key, "left").filter(
        col("stored_rows") > coalesce("near_rows", lit(0))
    )
    flagged = lookup_join(
        near_keys, dependent_changes.select(main_key, "entangled"), main_key, "left"
    )
    is_near = col("named").isNotNull().alias("is_near")
    referenced = {key: col("named")[key] for key in keys}
    referenced[main_key] = when(col("entangled"), col(main_key))
    return union_all([flagged, far_keys.select(main_key, "entangled")]).select(
        struct(is_near, struct(*keys).alias("keys")).alias(ORIGIN_COLUMN),
        struct(*(value.alias(key) for key, value in referenced.items())).alias("named"),
        *(
            referenced.get(c.name, lit(None)).cast(c.dataType).alias(c.name)
            for c in table.schema
        ),
    )


def _sort_keys_topologically(
    keys: Sequence[str], key_patterns: Sequence[Row]
) -> list[str] | None:
    """Order each key column before those its changes update, or return None if there is a cycle."""
    updated_by = {
        key: {p.key_name for p in key_patterns if p[key]} - {key} for key in keys
    }
    try:
        return list(TopologicalSorter(updated_by).static_order())
    except CycleError:
        return None
