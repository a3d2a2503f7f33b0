"""Incremental updates to services and per-provider counts from out-of-order patches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tourmart.operators.joins import filter_by_keys
from tourmart.operators.reshape import union_all
from tourmart.operators.upsert import net_changes, upsert
from tourmart.plans.reports.provider import count_services_by_state
from tourmart.schemas import SERVICE_VALUES
from tourmart.sources.scratch import materialize
from tourmart.streaming.stream import Stream, BatchWrites

_SORT_KEYS = {
    "services": "serviceid",
    "keyless_patches": "seq",
    "dashboard": "idProveedor",
}


def start_service_upsert(stream: Stream, services: DataFrame) -> StreamingQuery:
    """Upsert patches into ``services`` and publish the table after each batch."""
    patches = _compute_net_patches(stream, services)
    return stream.start(
        patches, lambda batch: _upsert_batch(stream, services, batch), stateful=True
    )


def start_provider_dashboard(stream: Stream, services: DataFrame) -> StreamingQuery:
    """Publish each provider's service counts as ``dashboard`` after each batch."""
    provider_services = services.select("serviceid", "idProveedor", "estado")

    def process_batch(changes: DataFrame) -> BatchWrites:
        writes = _upsert_batch(stream, provider_services, changes)
        counts = count_services_by_state(writes.append["services"])
        if "dashboard" in stream.output:
            retracted_counts = count_services_by_state(writes.retract["services"])
            affected_providers = materialize(
                union_all([counts, retracted_counts]), "touched-providers"
            )
            published_counts = filter_by_keys(
                stream.output.read("dashboard"), affected_providers, "idProveedor"
            )
            writes.retract["dashboard"] = materialize(published_counts, "shown-counts")
            counts = _apply_dashboard_deltas(
                writes.retract["dashboard"], retracted_counts, counts
            )
        writes.append["dashboard"] = counts
        return writes

    return stream.start(
        _compute_net_patches(stream, provider_services), process_batch, stateful=True
    )


def _compute_net_patches(stream: Stream, services: DataFrame) -> DataFrame:
    """Compute the net effect of all patches received so far for each service in a batch.

    The state holds one value and one ``seq`` per service and column, so a late patch cannot
    overwrite a newer one from an earlier batch. Patches with a null key pass through unchanged.
    """
    value_columns = [name for name in SERVICE_VALUES if name in services.columns]
    patches = stream.read("service_patches").select("seq", "serviceid", *value_columns)
    keyed = net_changes(patches, "serviceid", value_columns).withColumnRenamed(
        "first_seq", "seq"
    )
    return union_all([keyed, patches.filter(col("serviceid").isNull())])


def _upsert_batch(stream: Stream, initial: DataFrame, batch: DataFrame) -> BatchWrites:
    """Build the writes that upsert a batch. The first batch also writes all initial rows."""
    keyed = batch.filter(col("serviceid").isNotNull())
    keyless = batch.filter(col("serviceid").isNull())
    keyless = materialize(
        stream.output.unseen("keyless_patches", keyless), "keyless-patches"
    )
    retract = {}
    if "services" in stream.output:
        matched_services = filter_by_keys(
            stream.output.read("services"), keyed, "serviceid"
        )
        retract["services"] = materialize(matched_services, "named-services")
    merged = upsert(
        retract.get("services", initial), keyed.unionByName(keyless), "serviceid"
    ).table
    append = {
        "services": materialize(merged, "services"),
        "keyless_patches": keyless.select("seq"),
    }
    return BatchWrites(append=append, retract=retract, sort_keys=_SORT_KEYS)


def _apply_dashboard_deltas(
    dashboard: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    count_columns = dashboard.drop("idProveedor").columns
    return (
        union_all(
            [
                dashboard,
                added,
                removed.withColumns({name: -col(name) for name in count_columns}),
            ]
        )
        .groupBy("idProveedor")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .filter(col("total_servicios") > 0)
    )
