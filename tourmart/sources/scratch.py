"""Intermediate results, kept in the cluster's shared checkpoint folder.

Nothing is held only on an executor, so losing one never loses more than its running tasks.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tourmart.session import is_single_process
from tourmart.sources.files import OwnFolder

_active_scope: ContextVar[OwnFolder | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tourmart-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """An unused path in the shared folder, or in the open ``scratch_scope`` if there is one."""
    scope = _active_scope.get()
    parent = scope.path if scope else f"{_get_scratch_root(spark)}/tourmart"
    return f"{parent}/{name}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch data written inside the block when the block ends.

    DataFrames materialized inside must not be used afterwards, so publish results before leaving.
    """
    folder = OwnFolder(spark, _get_scratch_root(spark))
    token = _active_scope.set(folder)
    try:
        yield
    finally:
        _active_scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, name: str, spark: SparkSession | None = None
) -> DataFrame:
    """Compute ``rows`` once, as a scratch table, and return a frame that reads it.

    This cuts lineage as ``checkpoint()`` does. Being Parquet, the result also has a known size,
    which decides about broadcasts, and later steps read only the columns they need. It belongs to
    ``spark`` if that is given.
    """
    spark = spark or rows.sparkSession
    return _store(rows, scratch_path(spark, name), spark)


def write_bucketed(
    rows: DataFrame | Sequence[DataFrame], path: str, key: str, buckets: int
) -> DataFrame:
    """Store ``rows`` at a ``scratch_path`` so that joins on ``key`` need not shuffle them again.

    They should come in ``buckets`` partitions by ``key``, as each task writes a file per bucket.
    Several frames are written in turn, so that only one of their shuffles need be on disk.
    Spark keeps a bucket layout in the catalog; the frame holds on to it once the entry is dropped.
    """
    parts = [rows] if isinstance(rows, DataFrame) else rows
    spark = parts[0].sparkSession
    table = f"tourmart_{uuid4().hex}"
    try:
        for n, part in enumerate(parts):
            writer = part.write.mode("append" if n else "error").bucketBy(buckets, key)
            writer.saveAsTable(table, format="parquet", path=path)
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def keeps_only_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function materialize its result and remove the other scratch data that it wrote.

    Its first argument must be a session or a DataFrame.
    """

    @wraps(compute)
    def scoped(*arguments, **options) -> DataFrame:
        first = [*arguments, *options.values()][0]
        spark = first.sparkSession if isinstance(first, DataFrame) else first
        path = scratch_path(spark, compute.__name__.strip("_"))
        with scratch_scope(spark):
            return _store(compute(*arguments, **options), path, spark)

    return scoped


def _store(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
