"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tourmart.operators import sizing
from tourmart.sources.scratch import materialize

# The hot key list is capped because it is broadcast. Any key beyond the cap accounts for less
# than 1/_MAX_HOT_KEYS of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_TASK = 100
# Maximum number of keys to push down as an IN list. Larger key sets use a min/max range filter.
_MAX_IN_LIST_KEYS = 200
# Cap on the broadcast Bloom filter, in 64-bit words. More keys only raise the false positive rate.
_MAX_BLOOM_WORDS = 1 << 19
_BLOOM_BITS_PER_KEY = 3


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup`` that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup is broadcast if it
    fits the broadcast threshold; otherwise hot keys are salted. AQE skew handling is not enough:
    it only splits joins where both sides come directly from a shuffle, and most lookups here are
    aggregates.

    Detecting hot keys takes an extra pass over ``rows``. If ``rows`` is expensive to compute, pass
    its source table as ``skewed_like``. This only affects partition balance, never the result.

    Broadcasting collects the lookup on the driver first. Iterative callers disable ``broadcast``
    because their many small lookups add up to more than their input.
    """
    keys = [on] if isinstance(on, str) else list(on)

    def with_join_hint(df: DataFrame) -> DataFrame:
        return df if broadcast else df.hint("merge")

    if broadcast and sizing.fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    if sizing.has_small_input(rows):
        return rows.join(with_join_hint(lookup), keys, how)

    sample_source = rows if skewed_like is None else skewed_like
    hot_keys = materialize(_find_hot_keys(sample_source, keys), "hot-keys")
    if hot_keys.isEmpty():
        return rows.join(with_join_hint(lookup), keys, how)

    # Random suffixes avoid collisions with column names on either side.
    hot_key, num_salts, salt = (
        f"{name}_{uuid4().hex[:8]}" for name in ("_hot_key", "_salts", "_salt")
    )
    hot_keys = F.broadcast(hot_keys.toDF(hot_key, num_salts))

    def with_num_salts(df: DataFrame) -> DataFrame:
        flagged = df.join(hot_keys, struct(*keys) == col(hot_key), "left")
        return flagged.drop(hot_key).withColumn(num_salts, coalesce(num_salts, lit(1)))

    # Salt by partition id: unlike a random number, it is stable across task retries,
    # and unlike a row hash, it also spreads out identical rows.
    salted = with_num_salts(rows).withColumn(
        salt, spark_partition_id() % col(num_salts)
    )
    replicated = with_num_salts(lookup).withColumn(
        salt, explode(sequence(lit(0), col(num_salts) - 1))
    )
    return (
        salted.drop(num_salts)
        .join(with_join_hint(replicated.drop(num_salts)), [*keys, salt], how)
        .drop(salt)
    )


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table on ``key`` to a materialized, usually much smaller ``keys_df``."""
    pruned = table.filter(build_pushdown_filter(keys_df, key))
    return lookup_join(pruned, keys_df.select(key).distinct(), key, "left_semi").select(
        *table.columns
    )


def build_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate covering all given keys, for data skipping by file stats or indexes."""
    keys = keys_df.select(key).dropna()
    key_rows = keys.take(_MAX_IN_LIST_KEYS + 1)
    if len(key_rows) <= _MAX_IN_LIST_KEYS:
        return col(key).isin([row[0] for row in set(key_rows)])
    return col(key).between(*keys.agg(F.min(key), F.max(key)).first())


def split_by_bloom_filter(
    table: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a table into possible matches and definite non-matches without shuffling it.

    ``keys_df`` should be materialized. Each of its columns is hashed into a Bloom filter for the
    table column of the same name. Rows can only be ruled out if all keys are integers.
    """
    keys = keys_df.columns
    key_types = (side.schema[key].dataType for side in (table, keys_df) for key in keys)
    if not all(isinstance(data_type, IntegralType) for data_type in key_types):
        return table, table.limit(0)
    df, may_match = table, lit(False)
    for key, count in zip(keys, keys_df.agg(*map(F.count, keys)).first()):
        if not count:
            continue
        key_hash = xxhash64(col(key).cast("bigint"))
        word_index = pmod(key_hash, lit(min(count // 2 + 1, _MAX_BLOOM_WORDS)))
        mask = lit(0)
        for n in range(_BLOOM_BITS_PER_KEY):
            bit_index = shiftright(key_hash, 58 - 6 * n).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("bigint"), bit_index)
            )
        index_col, bits_col = (
            f"{name}_{uuid4().hex[:8]}" for name in ("_word", "_bits")
        )
        bloom_filter = keys_df.select(key).dropna().groupBy(word_index.alias(index_col))
        bloom_filter = materialize(
            bloom_filter.agg(bit_or(mask).alias(bits_col)), "sieve"
        )
        df = df.join(F.broadcast(bloom_filter), word_index == col(index_col), "left")
        may_match |= col(key).isNotNull() & col(bits_col).bitwiseAND(mask).eqNullSafe(
            mask
        )
    return df.filter(may_match).select(*table.columns), df.filter(~may_match).select(
        *table.columns
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys (including null) that need multiple tasks, with their salt counts.

    Sampling only affects salting, not the join result.
    """
    rows_per_task = sizing.rows_per_task(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    max_salts = sizing.shuffle_partitions(rows.sparkSession)
    return (
        rows.select(struct(*keys).alias("_hot_key"))
        .sample(fraction, seed=0)
        .groupBy("_hot_key")
        .agg(ceil(F.count("*") / (fraction * rows_per_task)).alias("tasks"))
        .filter(col("tasks") > 1)
        .orderBy(desc("tasks"))
        .limit(_MAX_HOT_KEYS)
        .select("_hot_key", least("tasks", lit(max_salts)).cast("int").alias("_salts"))
    )
