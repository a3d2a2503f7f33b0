"""Test the individual pipeline steps that have no SQL equivalent."""

import json

import pytest

from tests import one_by_one
from tests.expected import union_table_rows, read_decoded_messages, expected
from tests.support import assert_same_rows, load
from tourmart import routes
from tourmart.plans.steps import jobs


def test_unwrap_json_returns_single_encoded_document(spark, sample_tables):
    unwrapped = {
        row.seq: row for row in jobs.unwrap_json(spark, sample_tables).collect()
    }
    for seq, _, document, layers in read_decoded_messages(sample_tables):
        assert unwrapped[seq].layers == layers
        assert one_by_one.decode(unwrapped[seq].text.encode()) == (document, 1)


def test_require_object_reports_non_objects_with_json_type(spark, awkward_tables):
    json_types = {b"[]": "array", b"7": "number", b"null": "null"}
    expected_rows = []
    for message in load(awkward_tables, "messages"):
        try:
            one_by_one.decode(message["body"])
        except one_by_one.InvalidMessageError as error:
            if str(error) == "not_object":
                expected_rows.append(
                    (message["seq"], json_types.get(message["body"], "string"))
                )
    assert_same_rows(jobs.require_object(spark, awkward_tables), expected_rows)


def without_nulls(document):
    return one_by_one.clean_document(document, None)


def flat_preference(document):
    if not isinstance(document.get("preferencia"), dict):
        return document
    return {
        k: v
        for k, v in (document | document["preferencia"]).items()
        if k != "preferencia"
    }


def plural_link_id(document):
    singular = "_idTuristaXPreferencia"
    renamed = {
        f"{name}s": value for name, value in document.items() if name == singular
    }
    return {
        name: value for name, value in document.items() if name != singular
    } | renamed


LINK_QUEUES = [routes.SERVICE_PREFERENCE_QUEUE, routes.TOURIST_PREFERENCE_QUEUE]
PREVIEW_CASES = {
    "hoist_user_id": (
        [routes.PROVIDERS.queue],
        lambda d: one_by_one.clean_document(d, "providers"),
    ),
    "hoist_preference_id": (LINK_QUEUES, flat_preference),
    "rename_field": (LINK_QUEUES[1:], plural_link_id),
    "join_lists": (
        [routes.SEARCHES.queue, routes.INTERESTS.queue],
        lambda d: one_by_one.clean_document(d, "searches"),
    ),
    "drop_null_fields": ([route.queue for route in routes.ROUTES], without_nulls),
}


@pytest.mark.parametrize("name", PREVIEW_CASES)
def test_cleaning_step_preview_matches_reference(spark, awkward_tables, name):
    queues, reference_step = PREVIEW_CASES[name]
    previews = {
        row.seq: row for row in getattr(jobs, name)(spark, awkward_tables).collect()
    }
    for seq, _, document, _ in read_decoded_messages(awkward_tables, *queues):
        row = previews.pop(seq)
        after = json.loads(row.after)
        if name in (
            "hoist_user_id",
            "join_lists",
        ):  # Their reference steps also drop null fields.
            after = without_nulls(after)
        assert (json.loads(row.before), after) == (document, reference_step(document))
    assert not previews


def test_conform_to_schema_converts_accepted_messages_to_typed_rows(
    spark, sample_tables
):
    queue_by_seq = {
        message["seq"]: message["queue"] for message in load(sample_tables, "messages")
    }
    rows = [
        values | {"seq": seq}
        for seq, (_, values) in expected(sample_tables).changes.items()
    ]
    tables = {
        route.table: [row for row in rows if queue_by_seq[row["seq"]] == route.queue]
        for route in routes.ROUTES
    }
    result = jobs.conform_to_schema(spark, sample_tables)
    assert_same_rows(result, union_table_rows(tables, result.columns))
