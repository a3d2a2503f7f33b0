"""Entry points that read the typed change logs of services and bookings."""

from pyspark.sql import DataFrame, SparkSession

from tourmart.operators.joins import lookup_join
from tourmart.operators.reshape import union_all
from tourmart.operators.sizing import limit_task_size
from tourmart.operators.upsert import first_supplied_key, upsert, upsert_mixed_keys
from tourmart.operators.upsert.single_key import keyless
from tourmart.plans.changes import history, logs
from tourmart.schemas import BOOKING_KEYS, BOOKING_VALUES, SERVICE_VALUES
from tourmart.sources.outputs import OutputFolder
from tourmart.sources.scratch import scratch_scope
from tourmart.sources.tables import read_table, read_tables


def ordered_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert patches into services and publish them, keeping the latest non-null value per column.

    The ``seq`` of each patch without a service id is also published, so that rerunning the job on
    its output does not append those patches again.
    """
    services, patches = read_tables(
        spark, tables_dir, "services", "service_patches"
    ).values()
    source = OutputFolder(spark, tables_dir)
    applied_seqs = keyless(patches, "serviceid").select("seq")
    if "keyless_patches" in source:
        previous_seqs = source.read("keyless_patches")
        patches = lookup_join(patches, previous_seqs, "seq", "left_anti")
        applied_seqs = applied_seqs.union(previous_seqs)
    merged = upsert(services, patches, "serviceid").table
    output = OutputFolder(spark, output_dir)
    output.publish({"services": merged, "keyless_patches": applied_seqs.distinct()})
    return output.read("services")


def mixed_key_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each patch into bookings on its most specific non-null id, and publish the result."""
    bookings, patches = read_tables(
        spark, tables_dir, "bookings", "booking_patches"
    ).values()
    output = OutputFolder(spark, output_dir)
    with scratch_scope(spark), limit_task_size(bookings, patches):
        keyed = patches.withColumn("key_name", first_supplied_key(BOOKING_KEYS))
        output.publish(
            {"bookings": upsert_mixed_keys(bookings, keyed, BOOKING_KEYS).table}
        )
    return output.read("bookings")


def patch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each service patch as insert, update, noop or append, and count its matching rows."""
    services, patches = read_tables(
        spark, tables_dir, "services", "service_patches"
    ).values()
    return logs.outcomes(services, patches, "serviceid", SERVICE_VALUES)


def compact_patches(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the booking log to one net change per id. Publish null-id patches separately."""
    patches = read_table(spark, tables_dir, "booking_patches")
    outputs = {
        "compacted": logs.compact_changes(patches, "id", BOOKING_VALUES),
        "without_id": keyless(patches, "id"),
    }
    return OutputFolder(spark, output_dir).publish(outputs).read("compacted")


def service_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every version of each service's owner, name and state."""
    patches = read_table(spark, tables_dir, "service_patches")
    return history.build_version_history(patches, "serviceid", SERVICE_VALUES)


def booking_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the transitions between booking states."""
    return history.count_state_transitions(
        read_table(spark, tables_dir, "booking_patches")
    )


def stale_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the service values that a late-arriving patch overwrote with stale data."""
    patches = read_table(spark, tables_dir, "service_patches")
    return logs.find_stale_values(patches, "serviceid", SERVICE_VALUES)


def overwrite_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the bookings that each patch without a booking id would overwrite if merged."""
    bookings, patches = read_tables(
        spark, tables_dir, "bookings", "booking_patches"
    ).values()
    key_name = first_supplied_key(BOOKING_KEYS)
    value_columns_by_key = {
        "_idServicio": ["_idTurista", "estado"],
        "_idTurista": ["estado"],
    }
    return union_all(
        logs.count_affected_rows(
            bookings, patches.filter(key_name == key), key, value_columns
        )
        for key, value_columns in value_columns_by_key.items()
    )
