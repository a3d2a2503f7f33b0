"""Analyses of a typed change log: rows with a ``seq``, in which null means "not supplied"."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    when,
)

from tourmart.functions.stamps import latest_non_null, any_non_null
from tourmart.operators.joins import lookup_join
from tourmart.operators.upsert import outcome
from tourmart.operators.upsert.single_key import deduplicate_changes, stored_counts


def compact_changes(
    changes: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Compact the log to one net change per key, with its change count and ``seq`` range."""
    return (
        deduplicate_changes(
            changes.filter(col(key).isNotNull()).select("seq", key, *value_columns)
        )
        .groupBy(key)
        .agg(
            *(latest_non_null(name).alias(name) for name in value_columns),
            count("*").alias("patches"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def outcomes(
    table: DataFrame, changes: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the outcome and matched row count of each change when upserted on ``key``.

    Only the first change for a new key matches no rows, so no ordered scan is needed.
    """
    first_seqs = changes.groupBy(key).agg(F.min("seq").alias("first_seq"))
    key_stats = first_seqs.join(stored_counts(table, first_seqs, key), key, "left")
    deduplicated = deduplicate_changes(
        changes.select("seq", key, any_non_null(*value_columns).alias("has_values"))
    )
    rows_matched = coalesce(
        "stored_rows", (col("seq") > col("first_seq")).cast("bigint"), lit(0)
    )
    label = outcome(col(key).isNotNull(), rows_matched == 0, col("has_values"))
    return lookup_join(
        deduplicated, key_stats, key, "left", skewed_like=changes
    ).select("seq", key, label.alias("outcome"), rows_matched.alias("rows_matched"))


def find_stale_values(
    changes: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Find the keys and columns whose last received value differs from the last sent value."""
    unpivoted = (
        changes.filter(col(key).isNotNull())
        .withColumns({name: col(name).cast("string") for name in value_columns})
        .unpivot([key, "seq", "sent_at"], list(value_columns), "column_name", "value")
        .filter(col("value").isNotNull())
    )
    latest_values = unpivoted.groupBy(key, "column_name").agg(
        F.max(F.struct("seq", "sent_at", "value")).alias("kept"),
        F.max(F.struct("sent_at", "seq", "value")).alias("newest"),
    )
    is_stale = col("kept.sent_at").isNotNull() & (
        col("kept.value") != col("newest.value")
    )
    struct_fields = product(("kept", "newest"), ("seq", "value"))
    return latest_values.filter(is_stale).select(
        key,
        "column_name",
        *(
            col(struct)[field].alias(f"{struct}_{field}")
            for struct, field in struct_fields
        ),
    )


def count_affected_rows(
    table: DataFrame, changes: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Count the stored rows that each change, in isolation, would match on ``key`` and modify.

    To avoid joining changes to individual rows, each row is counted under every *pattern* it
    matches: a subset of its values, with the rest set to null. The all-null pattern counts the
    rows that a change matches, and the change's own pattern counts those it leaves unchanged.
    """

    def build_pattern(mask: Sequence[bool]) -> Column:
        return F.struct(
            *(
                when(lit(keep), col(name)).alias(name)
                for keep, name in zip(mask, value_columns)
            )
        )

    patterns = [
        build_pattern(mask)
        for mask in product((False, True), repeat=len(value_columns))
    ]
    null_pattern = patterns[0]
    full_pattern = patterns[-1]
    pattern_counts = (
        lookup_join(table, changes.select(key).distinct(), key, "left_semi")
        .select(key, explode(array_distinct(array(*patterns))).alias("pattern"))
        .groupBy(key, "pattern")
        .agg(count("*").alias("agreeing"))
    )
    change_patterns = changes.select(
        "seq",
        key,
        posexplode(array(null_pattern, full_pattern)).alias("is_own", "pattern"),
    )
    rows_matched = F.max("agreeing")
    rows_unchanged = F.max(col("agreeing") * col("is_own"))
    return (
        lookup_join(change_patterns, pattern_counts, [key, "pattern"], "left")
        .fillna(0, ["agreeing"])
        .groupBy("seq", lit(key).alias("key_name"), col(key).alias("key_value"))
        .agg(
            rows_matched.alias("rows_matched"),
            (rows_matched - rows_unchanged).alias("rows_changed"),
        )
    )
