"""Merge a change log with cyclic key column dependencies by replaying its connected components.

Key values are connected if they occur in the same track or change. Changes in different components
are independent, so one task replays each component in ``seq`` order in a single pass, regardless of
dependency chain length. Finding the components takes a logarithmic number of passes.

A component too large for one task is split into batches by ``seq`` range. Each batch references
fewer key values and so forms smaller components. The batches are merged sequentially.
"""

import math
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
)

from tourmart.operators.components import connected_components
from tourmart.operators.joins import lookup_join
from tourmart.operators.reshape import union_all
from tourmart.operators.sizing import rows_per_task
from tourmart.operators.upsert import replay
from tourmart.operators.upsert.reach import split_by_reachability
from tourmart.operators.upsert.single_key import Upserted
from tourmart.operators.upsert.stays import KeyedLog
from tourmart.sources.scratch import materialize

# Replaying this many entries is faster than starting another pass.
_LEAST_TASK_ENTRIES = 10_000
# Every batch also rewrites unaffected rows, so cap the batch count and split recursively.
_MAX_PARTS = 8

# Disable broadcasts: each batch's lookups are small, but together they add up to the whole log.
_join = partial(lookup_join, broadcast=False)

# Pickle the replay module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(replay)


def fits_one_task(rows: DataFrame, log: KeyedLog) -> bool:
    """Check if the rows and changes fit in one task, making a component search unnecessary."""
    return rows.count() + log.changes.count() <= rows_per_task(rows.sparkSession)


def merge(rows: DataFrame, log: KeyedLog) -> Upserted:
    """Merge any keyed change log into existing rows that have a ``track`` column."""
    spark = rows.sparkSession
    entries = union_all(
        [rows.select("track").distinct(), log.changes.drop("key_value")]
    )
    if fits_one_task(rows, log):
        return _replay(rows, entries, lit(0), log)

    entries = materialize(_with_components(entries, log), "entries")
    max_entries = max(rows_per_task(spark), _LEAST_TASK_ENTRIES)
    component_sizes = entries.groupBy("component").count()
    large_components = materialize(
        component_sizes.filter(col("count") > max_entries), "large-components"
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism, 2 * entries.count() // max_entries
    )
    task = pmod(xxhash64("component"), num_tasks)
    if (largest_size := large_components.agg(F.max("count")).first()[0]) is None:
        return _replay(rows, entries, task, log)

    small_entries, large_entries = _split_by_keys(
        entries, large_components, "component"
    )
    large_tracks = materialize(large_entries.select("track").dropna(), "large-tracks")
    small_rows, large_rows = _split_by_keys(rows, large_tracks, "track")
    changes = large_entries.filter(col("seq").isNotNull()).select(
        "seq", "key_name", *log.columns
    )
    num_batches = min(math.ceil(largest_size / max_entries) + 1, _MAX_PARTS)
    results = (
        _replay(small_rows, small_entries, task, log),
        _merge_in_parts(
            large_rows.drop("track"), KeyedLog.of(changes, log.keys), num_batches
        ),
    )
    return Upserted(*map(union_all, zip(*results)))


def _split_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> list[DataFrame]:
    """Split ``rows`` into ``[unmatched, matched]`` by whether their key is in ``keys_df``."""
    return [_join(rows, keys_df, key, how) for how in ("left_anti", "left_semi")]


def _merge_in_parts(table: DataFrame, log: KeyedLog, num_batches: int) -> Upserted:
    percentiles = [i / num_batches for i in range(1, num_batches)]
    min_seq, boundaries, max_seq = log.changes.agg(
        F.min("seq"), percentile_approx("seq", percentiles), F.max("seq")
    ).first()
    inserts = []
    for prev_end, end in pairwise(sorted({min_seq - 1, *boundaries, max_seq})):
        batch = log.part(col("seq").between(prev_end + 1, end))
        reachable, unaffected = split_by_reachability(
            table, batch.changes, batch.keys, broadcast=False
        )
        merged = merge(batch.with_tracks(reachable), batch)
        table = materialize(unaffected.unionByName(merged.table), "merged-rows")
        inserts.append(merged.inserts)
    return Upserted(table, materialize(union_all(inserts), "inserts"))


def _with_components(entries: DataFrame, log: KeyedLog) -> DataFrame:
    """Add a ``component`` ID to tracks and changes. Key hash collisions only merge components."""

    def hash_key(key: str) -> Column:
        value = coalesce(col("track")[key], key)
        return when(value.isNotNull(), xxhash64(*log.as_key(key, value)))

    nodes = array_compact(array(*map(hash_key, log.keys)))
    source_node = coalesce(
        *(when(col("key_name") == key, hash_key(key)) for key in log.keys), nodes[0]
    )
    merge_key_nodes = log.changes.select(
        xxhash64("key_name", "key_value").alias("other")
    ).distinct()
    edges = entries.select(source_node.alias("own"), explode(nodes).alias("other"))
    roots = connected_components(_join(edges, merge_key_nodes, "other", "left_semi"))
    with_roots = _join(entries.withColumn("node", source_node), roots, "node", "left")
    return with_roots.select(
        *entries.columns, coalesce("root", "node").alias("component")
    )


def _replay(
    rows: DataFrame, entries: DataFrame, task: Column, log: KeyedLog
) -> Upserted:
    keys = list(log.keys)
    columns = list(log.columns)
    replay_fn = replay.replay

    def replay_task(task_entries: pa.Table) -> pa.Table:
        return replay_fn(task_entries, keys, columns)

    schema = entries.select("track", "seq", *columns).schema.toNullable()
    replayed = (
        entries.withColumn("_task", task)
        .groupBy("_task")
        .applyInArrow(replay_task, schema)
    )
    replayed = materialize(replayed, "replayed")
    inserted = replayed.filter(col("seq").isNotNull())
    new_values = replayed.filter(col("seq").isNull()).select(
        "track", struct(*columns).alias("_new")
    )
    updated = _join(rows, new_values, "track").withColumns(
        {name: coalesce(col("_new")[name], name) for name in columns}
    )
    merged = union_all([updated, inserted]).select(*rows.drop("track").columns)
    return Upserted(merged, inserted.select("seq"))
