"""Shared streaming support: source, sink and checkpoint setup, exactly-once writes and replay."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tourmart.schemas import FEEDS
from tourmart.sources.instalments import land
from tourmart.sources.outputs import OutputFolder
from tourmart.sources.scratch import materialize, scratch_path, scratch_scope
from tourmart.streaming.compaction import compact

# Spark sets this while a batch runs. The query ID is stable for the lifetime of the checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class BatchWrites:
    """Arguments to ``OutputFolder.publish`` for one micro-batch."""

    replace: dict[str, DataFrame] = field(default_factory=dict)
    append: dict[str, DataFrame] = field(default_factory=dict)
    retract: dict[str, DataFrame] = field(default_factory=dict)
    sort_keys: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Stream:
    """Source, output and checkpoint configuration for a streaming query.

    ``source`` is a Parquet landing directory or any streaming DataFrame with the feed's columns,
    such as one read from a broker. With a trigger ``interval`` such as ``"1 minute"``, the query
    runs until stopped. Without one, it processes all available data and terminates.
    """

    source: str | DataFrame
    output: OutputFolder
    checkpoint_dir: str
    interval: str | None = None
    max_files_per_batch: int | None = None

    @classmethod
    def under(cls, spark: SparkSession, base_dir: str | None = None) -> "Stream":
        """Create a stream with its output, landing directory and checkpoint under ``base_dir``."""
        base_dir = base_dir or scratch_path(spark, "stream")
        return cls(
            f"{base_dir}/landing",
            OutputFolder(spark, base_dir),
            f"{base_dir}/checkpoint",
        )

    def read(self, feed: str) -> DataFrame:
        """Read the source as a streaming DataFrame with the feed's declared columns."""
        if isinstance(self.source, DataFrame):
            return self.source.select(*FEEDS[feed].names)
        reader = self.output.spark.readStream.schema(FEEDS[feed])
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.source, recursiveFileLookup=True)

    def published(self, name: str, initial: DataFrame) -> DataFrame:
        """Return the latest published version of a table, or ``initial`` if there is none yet."""
        return self.output.read(name) if name in self.output else initial

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame], BatchWrites],
        stateful: bool = False,
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch's new or updated rows and publish the result.

        Spark retries the last batch after a failure. Writes are idempotent: if the batch label in
        the manifest shows that its output was already published, the write is skipped.
        """
        spark = self.output.spark

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            batch_label = (
                f"{spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}/{batch_id}"
            )
            with scratch_scope(spark):
                if stateful:
                    # Reading the batch commits state, so read it fully and only once, even on retry.
                    batch = materialize(batch, "batch", spark)
                if batch_label != self.output.last_batch:
                    writes = process_batch(batch)
                    self.output.publish(**vars(writes), batch=batch_label)
                    for name in writes.append:
                        compact(self.output, name, writes.sort_keys.get(name))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode("update")
            .foreachBatch(publish_batch)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def versioned(self, updates: DataFrame) -> DataFrame:
        """Add a ``_version`` column so that ``get_latest_rows`` can deduplicate appended updates."""
        return updates.withColumn("_version", lit(self.output.version))

    def replay(
        self,
        log: DataFrame,
        chunk_filters: Sequence[Column],
        start_query: Callable[["Stream"], StreamingQuery],
    ) -> OutputFolder:
        """Write a log to the landing directory in chunks, running the query to completion on each."""
        for _ in land(log, chunk_filters, self.source):
            start_query(self).awaitTermination()
        return self.output


def get_latest_rows(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key in a table of ``Stream.versioned`` updates."""
    value_columns = [
        name for name in updates.columns if name not in (*keys, "_version")
    ]
    latest = max_by(struct(*value_columns), "_version").alias("latest")
    return updates.groupBy(*keys).agg(latest).select(*keys, "latest.*")
