"""SparkSession configuration and a helper for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only improve performance and reliability; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

_CONCURRENT_ACTIONS = 10

# Maps (session, config key) to the original value, then each active ``tuned`` block's override.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_overrides_lock = Lock()


def build_session(app_name: str = "tourmart", **settings: str) -> SparkSession:
    """Get or create a session with the recommended settings and the given overrides."""
    conf = SparkConf().setAll(list((RECOMMENDED_SETTINGS | settings).items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings. Use only for settings that do not affect results.

    Blocks may overlap across threads. The original values are restored when the last one exits.
    """
    with _conf_overrides_lock:
        for name, value in settings.items():
            _conf_overrides.setdefault(
                (spark, name), [spark.conf.get(name, None)]
            ).append(str(value))
            spark.conf.set(name, str(value))
    try:
        yield
    finally:
        with _conf_overrides_lock:
            for name, value in settings.items():
                original, *overrides = _conf_overrides.pop((spark, name))
                overrides.remove(str(value))
                if overrides:
                    _conf_overrides[spark, name] = [original, *overrides]
                    spark.conf.set(name, overrides[-1])
                elif original is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so that the Spark jobs run concurrently.

    The threads inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
