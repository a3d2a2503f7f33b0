"""Merge a log with few key runs (consecutive changes on one key column), one run at a time."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tourmart.functions.stamps import latest_non_null
from tourmart.operators.sizing import has_small_input, shuffle_partitions
from tourmart.operators.upsert.reach import split_by_reachability
from tourmart.operators.upsert.single_key import (
    Upserted,
    find_unmatched_changes,
    partial_update,
)
from tourmart.sources.scratch import materialize


def find_key_run_starts(keyed: DataFrame, limit: int) -> list[Row]:
    """Return the starting ``seq`` and ``key_name`` of the first ``limit`` key runs.

    The log is range-partitioned, and each partition also reports its first row as a start. One
    extra row per partition is therefore fetched, and rows that only continue a run are dropped.
    """
    num_partitions = shuffle_partitions(keyed.sparkSession)
    previous_key = lag("key_name").over(Window.partitionBy("range").orderBy("seq"))
    candidate_starts = (
        # The second sort key spreads even a heavily duplicated change across partitions.
        keyed.select("seq", "key_name", spark_partition_id().alias("origin"))
        .repartitionByRange(num_partitions, "seq", "origin")
        .withColumn("range", spark_partition_id())
        .withColumn("continues", col("key_name").eqNullSafe(previous_key))
        .filter(~col("continues"))
        .select("seq", "key_name")
        .orderBy("seq")
        .take(limit + num_partitions)
    )
    return [
        next(rows)
        for _, rows in groupby(candidate_starts, key=lambda row: row.key_name)
    ][:limit]


def merge(table: DataFrame, keyed: DataFrame, run_starts: Sequence[Row]) -> Upserted:
    """Compact all key runs in one aggregation, then upsert each in order into reachable rows."""
    keys = list(dict.fromkeys(start.key_name for start in run_starts))
    run_id = greatest(*(when(col("seq") >= s.seq, lit(s.seq)) for s in run_starts))
    key_values = (
        when(col("key_name") == key, col(key)).alias(f"by_{key}") for key in keys
    )
    net = materialize(
        keyed.groupBy(run_id.alias("stretch"), "key_name", *key_values)
        .agg(
            F.min("seq").alias("first_seq"),
            *(latest_non_null(c).alias(c) for c in table.columns),
        )
        .select("stretch", "key_name", "first_seq", *table.columns),
        "net-changes",
    )
    reachable, unreachable = split_by_reachability(table, net, keys)
    # A row's ``seq`` identifies the change that inserted it, and is null for existing rows.
    rows = reachable.select(*table.columns, lit(None).cast("bigint").alias("seq"))
    upsert_fn = _upsert_small if has_small_input(rows) else _upsert_large
    for start_seq, key in run_starts:
        rows = upsert_fn(rows, net.filter(col("stretch") == start_seq), key)
    rows = materialize(rows, "merged-rows")
    return Upserted(
        unreachable.unionByName(rows.drop("seq")), rows.select("seq").dropna()
    )


def _upsert_large(rows: DataFrame, net: DataFrame, key: str) -> DataFrame:
    rows = materialize(rows, "reachable-rows")
    inserts = find_unmatched_changes(rows, net, key).withColumnRenamed(
        "first_seq", "seq"
    )
    return partial_update(rows, net, key).unionByName(inserts.select(*rows.columns))


def _upsert_small(rows: DataFrame, net: DataFrame, key: str) -> DataFrame:
    """Upsert with a full outer join.

    The join reads its input once, so passes can be chained, but it cannot split a hot key.
    """
    value_columns = [name for name in rows.columns if name not in (key, "seq")]
    updates = net.select(key, struct("first_seq", *value_columns).alias("_new"))
    joined = rows.withColumn("_found", lit(True)).join(updates, key, "full")
    merged_values = {name: coalesce(col("_new")[name], name) for name in value_columns}
    seq = when(col("_found"), col("seq")).otherwise(col("_new.first_seq"))
    return joined.withColumns(merged_values | {"seq": seq}).select(*rows.columns)
