"""Flatten messages from the two queues that link services and tourists to preferences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, map_contains_key

from tourmart import routes
from tourmart.functions.documents import drop_null_fields
from tourmart.functions.json_values import as_exact_integer
from tourmart.operators.messages import documents, filter_by_queues


def service_links(messages: DataFrame) -> DataFrame:
    """Extract service-to-preference links, one row per message."""
    link_messages = filter_by_queues(messages, routes.SERVICE_PREFERENCE_QUEUE)
    return _flatten(
        documents(link_messages, routes.hoist_preference_id), ["_idServicio"]
    )


def tourist_links(messages: DataFrame) -> DataFrame:
    """Extract tourist-to-preference links, one row per message."""
    link_messages = filter_by_queues(messages, routes.TOURIST_PREFERENCE_QUEUE)
    cleaned = documents(link_messages, routes.hoist_preference_id, routes.fix_link_id)
    return _flatten(cleaned, ["_idTuristaXPreferencias", "_idTurista"])


def _flatten(cleaned: DataFrame, id_fields: Sequence[str]) -> DataFrame:
    """Extract the ids as columns. ``preference_left`` flags a preference that is not an object."""
    document = col("document")
    return cleaned.select(
        "seq",
        *(
            as_exact_integer(document[name]).alias(name)
            for name in [*id_fields, "_idPreferencias"]
        ),
        map_contains_key(drop_null_fields(document), "preferencia").alias(
            "preference_left"
        ),
    )
