"""Helpers for unioning DataFrames and exploding rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

_MAX_ARRAY_LENGTH = 4096


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def union_with_label(frames: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union like ``union_all``, prepending a ``label_col`` column with each DataFrame's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in frames.items()
    )


def computed_once(rows: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating expensive ``columns``.

    Predicate pushdown inlines projected expressions into the filter. Filters on a generator's
    output cannot be pushed below it, so a generator is used as an optimization barrier.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*other_cols, inline(array(struct(*columns))))


def explode_range(
    rows: DataFrame, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Repeat each row for every integer in ``[start, end]``, using blocks to limit array size."""
    block_end = least(col("_block") + (_MAX_ARRAY_LENGTH - 1), end)
    return (
        rows.filter(start <= end)
        .withColumn("_block", explode(sequence(start, end, lit(_MAX_ARRAY_LENGTH))))
        .withColumn(output_col, explode(sequence("_block", block_end)))
        .drop("_block")
    )
