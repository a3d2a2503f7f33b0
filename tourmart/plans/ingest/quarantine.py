"""Quarantine invalid messages, and replay them once the table schemas accept them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tourmart.operators.messages import to_changes, to_rejects, validate_messages
from tourmart.routes import ROUTES, Route
from tourmart.sources.outputs import OutputFolder
from tourmart.sources.scratch import materialize


def quarantine(
    output: OutputFolder, messages: DataFrame, routes: Sequence[Route] = ROUTES
) -> OutputFolder:
    """Publish the messages that fail validation as ``rejects``."""
    return output.publish({"rejects": to_rejects(validate_messages(messages, routes))})


def replay(output: OutputFolder, routes: Sequence[Route]) -> DataFrame:
    """Revalidate the published ``rejects`` against new routes, and return the result.

    Messages that now pass are removed from quarantine and, unless already present, appended to
    ``recovered_<table>`` as typed changes ready to upsert. The rest stay quarantined with an
    updated rejection reason.
    """
    rejects = output.read("rejects").withColumnRenamed("reason", "old_reason")
    validated = materialize(validate_messages(rejects, routes), "replayed")
    recovered = {
        f"recovered_{route.table}": to_changes(validated, route) for route in routes
    }
    output.publish(
        replace={"rejects": to_rejects(validated)},
        append={
            name: output.unseen(name, changes) for name, changes in recovered.items()
        },
    )
    return validated
