"""Top-N selection and row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, spark_partition_id

from tourmart.operators.sizing import has_small_input
from tourmart.sources.scratch import materialize


def count_desc_order(count_col: str, label_col: str) -> list[Column]:
    """Return the ranking order: count descending, then label as a deterministic tiebreaker."""
    return [desc(count_col), asc_nulls_last(label_col)]


def top_rows(df: DataFrame, order_by: Sequence[Column], top_n: int) -> DataFrame:
    """Limit to the first ``top_n`` rows, then add their row number as ``place``."""
    top_df = df.orderBy(*order_by).limit(top_n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their row number as ``place``.

    Spark applies the limit in every task before the shuffle, so a large group shuffles at most
    ``top_n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= top_n)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add a 1-based row number within each group as ``place``. Keys must not be null.

    Rows are evenly range-partitioned, numbered within each partition, and offset by the group's
    row count in earlier partitions. This avoids sorting a whole group in one task.
    """
    if keys and has_small_input(df):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("place", row_number.cast("bigint"))

    # Range boundaries are resampled on each evaluation, so materialize to keep them stable.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    partition_cols = [*keys, "_range"]
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, (running_count - col("count")).alias("_ahead"))
    )
    row_number = col("_ahead") + F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    return partitioned.join(offsets, partition_cols).select(
        *df.columns, row_number.alias("place")
    )
