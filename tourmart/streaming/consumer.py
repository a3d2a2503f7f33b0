"""Streaming consumer that ingests raw messages into the six stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tourmart.operators.reshape import explode_range, union_all
from tourmart.operators.upsert.reach import fetch_reachable, prefilter_reachable
from tourmart.plans.ingest.merge import ingest_onto
from tourmart.routes import ROUTES, Route
from tourmart.sources.outputs import SIGN, OutputFolder, compute_net_counts
from tourmart.sources.scratch import materialize
from tourmart.streaming.stream import Stream, BatchWrites


def start_consumer(
    stream: Stream, initial: Mapping[str, DataFrame], routes: Sequence[Route] = ROUTES
) -> StreamingQuery:
    """Continuously upsert messages into the routes' tables, seeded from ``initial``.

    Each batch publishes its tables, ``rejects`` and ``audit`` counts as one version. It retracts
    the rows it could match and appends their updated versions, so write volume is proportional to
    the changes. Changes are applied in ``seq`` order within a batch, and later batches take
    precedence over earlier ones.
    """
    sort_keys = {
        route.table: route.key_columns[0] for route in routes if route.key_columns
    }

    def process_batch(batch_df: DataFrame) -> BatchWrites:
        candidate_dfs: dict[str, DataFrame] = {}
        unchanged_dfs: dict[str, DataFrame] = {}
        skipped_tables: set[str] = set()

        def load_target_rows(route: Route, changes: DataFrame) -> DataFrame | None:
            if route.table not in stream.output:
                df = initial.get(route.table)
                if df is not None:
                    df, unchanged_dfs[route.table] = prefilter_reachable(
                        df, changes, route.key_columns
                    )
                return df
            if changes.isEmpty():
                skipped_tables.add(route.table)
            elif route.key_columns:
                candidate_dfs[route.table] = _read_candidate_rows(
                    stream.output, route, changes
                )
            return candidate_dfs.get(route.table)

        result = ingest_onto(batch_df, load_target_rows, routes)
        audit_df = result.audit.withColumn("batch", lit(stream.output.version))
        appends = {
            name: df for name, df in result.tables.items() if name not in skipped_tables
        }
        appends |= {
            name: union_all([appends[name], df]) for name, df in unchanged_dfs.items()
        }
        appends |= {"rejects": result.rejects, "audit": audit_df}
        return BatchWrites(append=appends, retract=candidate_dfs, sort_keys=sort_keys)

    return stream.start(stream.read("messages"), process_batch)


def _read_candidate_rows(
    output: OutputFolder, route: Route, changes: DataFrame
) -> DataFrame:
    """Read the current rows that ``changes`` could match.

    A retraction has the same keys as the row it removes, so only candidate rows need net counts.
    """
    prefiltered_df, _ = prefilter_reachable(
        output.read_signed(route.table), changes, route.key_columns
    )
    candidate_df = fetch_reachable(prefiltered_df, changes, route.key_columns)
    if not output.paths(route.table, retracted=True):
        return candidate_df.drop(SIGN)
    exploded_df = explode_range(
        compute_net_counts(candidate_df), "_copy", lit(1), col(SIGN)
    )
    return materialize(exploded_df.drop("_copy", SIGN), "current-rows")
