"""Entry points that run a single ingest step over a full log, reusing the ingest operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_json, try_parse_json, when

from tourmart import routes
from tourmart.functions import documents, json_values
from tourmart.operators import messages
from tourmart.operators.upsert import single_key
from tourmart.plans.changes.jobs import patch_outcomes
from tourmart.plans.ingest.combined import as_one_table, message_values
from tourmart.routes import ROUTES, Cleaner
from tourmart.schemas import SERVICE_VALUES
from tourmart.sources.outputs import OutputFolder
from tourmart.sources.tables import read_table, read_tables


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the rows of all six stored tables with their declared schemas."""
    return as_one_table(read_tables(spark, tables_dir))


def table_sink(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six tables as one new version and return the row count per table.

    Passing a stopped consumer's folder as both input and output compacts its small files.
    """
    tables = read_tables(spark, tables_dir)
    output = OutputFolder(spark, output_dir).publish(tables)
    written_df = as_one_table({name: output.read(name) for name in tables})
    return written_df.groupBy("table_name").agg(count("*").alias("total"))


def decode_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode each message body to text, returning null for invalid UTF-8."""
    messages_df = read_table(spark, tables_dir, "messages")
    return messages_df.select("seq", messages.body_text().alias("text"))


def unwrap_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each message body with its layers of JSON string encoding removed."""
    messages_df = read_table(spark, tables_dir, "messages")
    return messages.unwrap_json_layers(messages_df).select("seq", "layers", "text")


def require_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the messages that are valid JSON but not objects, along with their JSON type."""
    text = col("text")
    json_type = when(
        json_values.is_json(text), json_values.get_json_type(try_parse_json(text))
    )
    json_types_df = unwrap_json(spark, tables_dir).select(
        "seq", json_type.alias("kind")
    )
    return json_types_df.filter(col("kind") != "object")


def hoist_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview provider messages before and after extracting the nested user id."""
    return _preview_cleaner(
        spark, tables_dir, routes.hoist_user_id, routes.PROVIDERS.queue
    )


def hoist_preference_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview preference links before and after extracting the nested preference id."""
    queues = routes.SERVICE_PREFERENCE_QUEUE, routes.TOURIST_PREFERENCE_QUEUE
    return _preview_cleaner(spark, tables_dir, routes.hoist_preference_id, *queues)


def rename_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview tourist preference links before and after renaming the misnamed link id field."""
    return _preview_cleaner(
        spark, tables_dir, routes.fix_link_id, routes.TOURIST_PREFERENCE_QUEUE
    )


def join_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview searches and declared interests before and after joining their lists into strings."""
    queues = routes.SEARCHES.queue, routes.INTERESTS.queue
    return _preview_cleaner(spark, tables_dir, routes.join_interest_lists, *queues)


def drop_null_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview all routed messages before and after dropping their null fields."""
    return _preview_cleaner(
        spark, tables_dir, documents.drop_null_fields, *(r.queue for r in ROUTES)
    )


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid message cast to its target table's schema, as the merge receives it."""
    validated_df = messages.validate_messages(read_table(spark, tables_dir, "messages"))
    table_name = messages.destination().alias("table_name")
    return validated_df.filter(col("reason").isNull()).select(
        "seq", table_name, *message_values()
    )


def match_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the existing rows for each service id in the patches; 0 indicates a new service."""
    services, net_patches = _load_services_and_net_patches(spark, tables_dir)
    counts = single_key.stored_counts(services, net_patches, "serviceid")
    return net_patches.select("serviceid").join(counts, "serviceid", "left").fillna(0)


def partial_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the existing services with the patches applied, without inserting new rows."""
    return single_key.partial_update(
        *_load_services_and_net_patches(spark, tables_dir), "serviceid"
    )


def insert_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the services that would be inserted, each with the first patch that references it."""
    return single_key.find_unmatched_changes(
        *_load_services_and_net_patches(spark, tables_dir), "serviceid"
    )


def key_only_noop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the no-op patches, which match a service but have no values to update."""
    return (
        patch_outcomes(spark, tables_dir)
        .filter(col("outcome") == "noop")
        .drop("outcome")
    )


def append_keyless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the patches without a service id, each of which would be appended as a new row."""
    patches = read_table(spark, tables_dir, "service_patches")
    return single_key.keyless(patches, "serviceid").select("seq", *SERVICE_VALUES)


def _preview_cleaner(
    spark: SparkSession, tables_dir: str, cleaner: Cleaner, *queues: str
) -> DataFrame:
    messages_df = messages.filter_by_queues(
        read_table(spark, tables_dir, "messages"), *queues
    )
    document = col("document")
    return messages.documents(messages_df).select(
        "seq",
        to_json(document).alias("before"),
        to_json(cleaner(document)).alias("after"),
    )


def _load_services_and_net_patches(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    services, patches = read_tables(
        spark, tables_dir, "services", "service_patches"
    ).values()
    return services, single_key.net_changes(patches, "serviceid", SERVICE_VALUES)
