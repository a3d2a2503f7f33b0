"""Fault injection to verify consumer crash recovery against a real deployment's storage."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tourmart.operators.messages import destination
from tourmart.operators.reshape import union_with_label, union_all
from tourmart.operators.sizing import limit_task_size
from tourmart.sources.instalments import in_seq_order, land
from tourmart.sources.outputs import SIGN, OutputFolder, compute_net_counts
from tourmart.sources.scratch import materialize
from tourmart.streaming.consumer import start_consumer
from tourmart.streaming.stream import Stream

_INJECTED_FAILURE_MESSAGE = "stopped on purpose by the recovery drill"
_RECONCILIATION_METRICS = (
    "rows_before",
    "rows_after",
    "distinct_rows",
    "null_cells",
    "accepted",
    "rejected",
)


class _FailBeforePublish(OutputFolder):
    """Output folder that writes a batch's files but fails before committing the manifest."""

    def _record(self, version: int, manifest: dict) -> None:
        raise InterruptedError(_INJECTED_FAILURE_MESSAGE)


def run_recovery_drill(
    stream: Stream, messages: DataFrame, initial: Mapping[str, DataFrame]
) -> None:
    """Consume a log, injecting a failure in the second chunk, then restart with no new input."""
    output = stream.output
    failing_stream = replace(
        stream, output=_FailBeforePublish(output.spark, output.path)
    )
    for chunk_index in land(messages, in_seq_order(messages), stream.source):
        if chunk_index == 1:
            _expect_no_new_version(failing_stream, initial)
        start_consumer(stream, initial).awaitTermination()
    _expect_no_new_version(stream, initial)


def reconcile(initial: Mapping[str, DataFrame], output: OutputFolder) -> DataFrame:
    """Compute per-table metrics from the published output to detect lost or duplicated messages."""

    def compute_table_stats(name: str) -> DataFrame:
        net_counts = compute_net_counts(output.read_signed(name))
        null_count = sum(
            col(column).isNull().cast("int") for column in net_counts.drop(SIGN).columns
        )
        return net_counts.agg(
            F.sum(SIGN).alias("rows_after"),
            count("*").alias("distinct_rows"),
            F.sum(null_count * col(SIGN)).alias("null_cells"),
        )

    table_name = destination().alias("table_name")
    accepted = output.read("audit").filter(col("outcome") != "reject")
    initial_counts = {
        name: table.agg(count("*").alias("rows_before"))
        for name, table in initial.items()
    }
    metric_dfs = [
        union_with_label(initial_counts, "table_name"),
        union_with_label(
            {name: compute_table_stats(name) for name in initial}, "table_name"
        ),
        accepted.select(table_name, col("total").alias("accepted")),
        output.read("rejects").select(table_name, lit(1).alias("rejected")).dropna(),
    ]
    totals = (F.sum(name).alias(name) for name in _RECONCILIATION_METRICS)
    result = union_all(metric_dfs).groupBy("table_name").agg(*totals).fillna(0)
    with limit_task_size(*map(output.read_signed, initial)):
        return materialize(result, "reconciled")


def _expect_no_new_version(stream: Stream, initial: Mapping[str, DataFrame]) -> None:
    previous_version = stream.output.version
    try:
        start_consumer(stream, initial).awaitTermination()
    except StreamingQueryException as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    if stream.output.version != previous_version:
        raise RuntimeError(
            "A run that should have changed nothing published a new version"
        )
