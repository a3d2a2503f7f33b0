"""Size estimates for choosing between a simple plan and one that splits skewed keys."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourmart.session import tuned

ROWS_PER_TASK_SETTING = "spark.tourmart.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000
BYTES_PER_TASK_SETTING = "spark.tourmart.bytesPerTask"
_DEFAULT_BYTES_PER_TASK = 8 << 20

# Spark reads files in splits of at least this size, regardless of per-row processing cost.
_MIN_SPLIT_BYTES = 4 << 20
_COSTLY_TASK_BYTES = 256 << 10
# Spark's default estimate for a source of unknown size.
_UNKNOWN_BYTES = (1 << 63) - 1
# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_task_size(*inputs: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that limits partition size, so larger ``inputs`` get more tasks.

    Spark sizes tasks by compressed bytes, but a row of a few IDs is about 20x larger in a hash
    table or a sort. Run actions inside the ``with`` block; defining DataFrames there is not enough.
    """
    spark = inputs[0].sparkSession
    bytes_per_task = int(
        spark.conf.get(BYTES_PER_TASK_SETTING, str(_DEFAULT_BYTES_PER_TASK))
    )
    # Shuffle data is about twice the size of the same rows in Parquet.
    num_partitions = 2 * sum(map(_file_bytes, inputs)) // bytes_per_task
    settings = {
        "spark.sql.files.maxPartitionBytes": bytes_per_task,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": bytes_per_task,
        "spark.sql.shuffle.partitions": max(shuffle_partitions(spark), num_partitions),
    }
    return tuned(spark, settings)


def bucket_count(rows: DataFrame, row_bytes: Column) -> int:
    """Choose a bucket count for ``rows``. Unlike shuffle partitions, buckets are never coalesced.

    Falls back to summing ``row_bytes`` only if a source has no size estimate.
    """
    spark = rows.sparkSession
    total_bytes = _input_bytes(rows)
    if total_bytes >= _UNKNOWN_BYTES:
        total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    bytes_per_task = int(
        spark.conf.get(BYTES_PER_TASK_SETTING, str(_DEFAULT_BYTES_PER_TASK))
    )
    coalesce_enabled = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "true"
    )
    min_buckets = (
        spark.sparkContext.defaultParallelism
        if coalesce_enabled
        else shuffle_partitions(spark)
    )
    return max(min_buckets, min(total_bytes // bytes_per_task, _MAX_BUCKETS))


def _file_bytes(rows: DataFrame) -> int:
    """Return the input size in bytes, or 0 for non-file sources, which have no usable estimate."""
    return _input_bytes(rows) if rows.inputFiles() else 0


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_bytes(leaves.apply(index)) for index in range(leaves.size()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check if the plan's size estimate, based on file sizes, is within the broadcast threshold."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    return _plan_bytes(plan) <= _broadcast_limit(rows.sparkSession)


def has_small_input(rows: DataFrame) -> bool:
    """Check if the total input file size of ``rows`` is within the broadcast threshold."""
    return _input_bytes(rows) <= _broadcast_limit(rows.sparkSession)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    Inputs large enough to use all cores are returned unchanged, so this never adds a large shuffle.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    total_bytes = _input_bytes(rows)
    num_partitions = min(num_cores, total_bytes // _COSTLY_TASK_BYTES)
    if num_partitions <= 1 or total_bytes >= num_cores * _MIN_SPLIT_BYTES:
        return rows
    return rows.repartition(num_partitions)
