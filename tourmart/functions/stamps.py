"""Last-write-wins expressions based on each change's sequence number.

The value with the highest ``seq`` is the latest. Because max is commutative, associative and
idempotent, an ordered merge can process any part of the change log in parallel.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, max_by, struct, when


def value_with_seq(column: str) -> Column:
    """Return ``struct(seq, value)`` if the column is non-null, else null."""
    value = col(column)
    return when(value.isNotNull(), struct("seq", value.alias("value")))


def latest_non_null(column: str) -> Column:
    """Aggregate the column to its non-null value with the highest ``seq``."""
    return max_by(column, when(col(column).isNotNull(), col("seq")))


def any_non_null(*columns: str) -> Column:
    """Check whether at least one of the columns is non-null."""
    has_value = lit(False)
    for column in columns:
        has_value |= col(column).isNotNull()
    return has_value
