"""Tests for message decoding, cleaning and validation. The malformed bodies are synthetic."""

import json
from datetime import date

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, map_keys, struct, to_json
from pyspark.sql.types import BooleanType, DateType, DoubleType

from tests import one_by_one
from tests.support import assert_same_rows, make_message_rows, make_df, write_tables
from tourmart import routes
from tourmart.functions.json_values import MAX_DEPTH
from tourmart.operators.messages import decode, documents, to_changes, validate_messages
from tourmart.plans.ingest import jobs


def encode_json_layers(body, layers):
    for _ in range(layers - 1):
        body = json.dumps(body)
    return body


def messages(spark, queue, bodies):
    return make_df(
        spark, "messages", make_message_rows(*((queue, body) for body in bodies))
    )


def column(df, col):
    return [row[0] for row in df.orderBy("seq").select(col).collect()]


BODIES_BY_STATUS = {
    "ok": [
        ' \n{ "a" : 1 }\t',
        '{"a":{"x":1,"X":2}}',
        '{"a":"]}"}',
        ' "{}" ',
        encode_json_layers("{}", 5),
    ],
    "invalid_utf8": [b"\xff", b'{"a":"\xc3"}', b'{"a":"\xed\xa0\x80"}', b"\xc0\xaf"],
    "not_object": [
        "[]",
        '[{"a":1}]',
        "7",
        "true",
        "null",
        '"7"',
        encode_json_layers("{}", 6),
    ],
    "invalid_json": [
        *[
            "",
            " ",
            '""',
            '"x"',
            "{",
            '{"a":1,}',
            "{'a':1}",
            '{"a":NaN}',
            '{"a":01}',
            "\ufeff{}",
        ],
        *['{"a":"\t"}', '{"a":"\\x"}', '"{}\\x"', '{"a":1,"a":1}', '{"a":1,"A":2}'],
        *['{"a":1,"\\u0061":2}', '{"a":{"b":1,"b":2}}', '[{"b":1,"b":2}]'],
        *[
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "{}}",
            "{},{}]",
            '{},"b":1',
            "1,2",
            "1]",
            "[]]",
            "[]}",
        ],
        *[
            '"{}" x',
            '"{}""{}"',
            encode_json_layers("{} x", 3),
            encode_json_layers('"{}" x', 5),
        ],
    ],
}


@pytest.mark.parametrize("status", BODIES_BY_STATUS)
def test_decode_status(spark, status):
    bodies = BODIES_BY_STATUS[status]
    actual_statuses = column(decode(messages(spark, "any", bodies)), "status")
    assert dict(zip(bodies, actual_statuses)) == dict.fromkeys(bodies, status)


def test_decode_preserves_field_order_across_encoding_layers(spark):
    field_names = [f"field{n}" for n in (9, 30, 2, *range(100, 60, -1))]
    body = json.dumps(dict.fromkeys(field_names))
    decoded_df = decode(
        messages(spark, "any", [encode_json_layers(body, n) for n in range(1, 6)])
    )
    assert column(decoded_df, "layers") == [1, 2, 3, 4, 5]
    assert column(decoded_df, map_keys("document")) == [field_names] * 5


FRAGMENTS = st.sampled_from([*'{}[],:"\\ 1', '"a"', "null", "{}"])
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=4),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.text("aAb", max_size=2), inner),
    max_leaves=4,
)


@st.composite
def damaged_bodies(draw):
    value = json.dumps(draw(JSON_VALUES), ensure_ascii=draw(st.booleans()))
    text = encode_json_layers(value, draw(st.integers(1, 3)))
    offset = len(text) - draw(st.integers(0, len(text)))
    noise = "".join(draw(st.lists(FRAGMENTS, max_size=4)))
    return encode_json_layers(
        text[:offset] + noise + text[offset:], draw(st.integers(1, 4))
    ).encode()


def test_decode_matches_strict_parser(spark):
    bodies = []

    # Collect the examples first so that a single Spark job can decode them all.
    @settings(
        max_examples=1500, phases=[Phase.generate], derandomize=True, database=None
    )
    @given(damaged_bodies())
    def collect_examples(body):
        bodies.append(body)

    def get_expected_row(body):
        try:
            document, layers = one_by_one.decode(body)
        except one_by_one.InvalidMessageError as error:
            return body, str(error), None, None
        return body, "ok", layers, ",".join(document)

    collect_examples()
    field_names = array_join(map_keys("document"), ",")
    decoded_df = decode(messages(spark, "any", bodies)).select(
        "body", "status", "layers", field_names
    )
    assert_same_rows(decoded_df, map(get_expected_row, bodies))


CLEANING_CASES = {
    routes.hoist_user_id: [
        ({"usuarios": {"id": 7, "rol": "x"}, "usuarios_id": 1}, {"usuarios_id": 7}),
        ({"usuarios_id": 1, "usuarios": {"id": None}}, {"usuarios_id": 1}),
        ({"usuarios": {"ID": 7}}, {}),
        ({"usuarios": '{"id":7}'}, {"usuarios": '{"id":7}'}),
        ({"USUARIOS": {"id": 7}}, {"USUARIOS": {"id": 7}}),
    ],
    routes.hoist_preference_id: [
        ({"preferencia": {"_idPreferencias": 3, "x": 1}}, {"_idPreferencias": 3}),
        (
            {"_idPreferencias": 1, "preferencia": {"_idPreferencias": None}},
            {"_idPreferencias": None},
        ),
        ({"_idPreferencias": 1, "preferencia": {}}, {"_idPreferencias": 1}),
        ({"preferencia": None}, {"preferencia": None}),
    ],
    routes.fix_link_id: [
        (
            {"_idTuristaXPreferencias": 1, "_idTuristaXPreferencia": 2},
            {"_idTuristaXPreferencias": 2},
        ),
        ({"_idTuristaXPreferencia": None}, {"_idTuristaXPreferencias": None}),
        ({"_idTuristaXPreferencias": 1}, {"_idTuristaXPreferencias": 1}),
    ],
    routes.join_interest_lists: [
        (
            {"pais": ["CR", "PA"], "intereses": ["spa"]},
            {"pais": "CR,PA", "intereses": "spa"},
        ),
        (
            {"pais": [], "intereses": ["b", " a", "b"]},
            {"pais": "", "intereses": "b, a,b"},
        ),
        ({"intereses": [1, True, None, "true"]}, {"intereses": "1,True,None,true"}),
        ({"pais": ["CR"], "intereses": []}, {"pais": ["CR"], "intereses": []}),
        (
            {"pais": ["CR"], "intereses": '["spa"]'},
            {"pais": ["CR"], "intereses": '["spa"]'},
        ),
    ],
}


@pytest.mark.parametrize(
    "cleaner", CLEANING_CASES, ids=["user", "preference", "link", "lists"]
)
def test_cleaner(spark, cleaner):
    inputs, expected = zip(*CLEANING_CASES[cleaner])
    cleaned_df = documents(messages(spark, "any", map(json.dumps, inputs)), cleaner)
    assert tuple(map(json.loads, column(cleaned_df, to_json("document")))) == expected


def test_validation_reports_first_applicable_reject_reason(spark):
    reason_by_body = {
        '{"estado":"abc","canal":1,"id":[1]}': "non_scalar",
        '{"serviceName":{}}': "non_scalar",
        '{"estado":"abc","canal":1}': "unknown_column",
        '{"pais":"CR"}': "unknown_column",
        '{"estado":"abc"}': "bad_type",
        '{"canal":null,"SERVICEID":1}': None,
    }
    validated_df = validate_messages(
        messages(spark, routes.SERVICES.queue, reason_by_body)
    )
    assert column(validated_df, "reason") == list(reason_by_body.values())
    unknown_queue_df = messages(spark, "QUEUE_SERVICES", [b"\xff"])
    assert column(validate_messages(unknown_queue_df), "reason") == ["unknown_queue"]


@pytest.mark.parametrize(
    "name, conversions",
    [
        (
            "estado",
            {"true": 1, "false": 0, "1.9": 1, "-1.9": -1, "1e3": 1000, '" +07 "': 7},
        ),
        ("estado", {"2147483647": 2**31 - 1, "2147483648": None, '"2147483648"': None}),
        ("id", {str(-(2**63)): -(2**63), str(2**63): None, "1e30": None}),
        (
            "id",
            dict.fromkeys(['""', '"1.0"', '"1e3"', '"true"', '"7\\n"', '"٣"', '"-"']),
        ),
        (
            "serviceName",
            {"1.0": "1", "1e3": "1000", "1e-7": "0.0000001", "true": "true", '""': ""},
        ),
    ],
)
def test_values_are_cast_or_rejected(spark, name, conversions):
    route = routes.SERVICES
    bodies = [f'{{"{name}":{value}}}' for value in conversions]
    validated_df = validate_messages(messages(spark, route.queue, bodies), [route])
    expected = [
        ("bad_type" if value is None else None, value) for value in conversions.values()
    ]
    assert column(validated_df, struct("reason", f"services.{name}")) == expected


def test_nested_id_overrides_case_variant_and_both_are_type_checked(spark):
    bodies = [
        f'{{"USUARIOS_ID":{value},"usuarios":{{"id":2}}}}' for value in ("1", '"x"')
    ]
    validated_df = validate_messages(
        messages(spark, routes.PROVIDERS.queue, bodies), [routes.PROVIDERS]
    )
    assert column(validated_df, "reason") == [None, "bad_type"]
    assert column(to_changes(validated_df, routes.PROVIDERS), "usuarios_id") == [2]


def test_key_defaults_to_first_candidate_unless_declared(spark):
    bodies = [
        '{"idProveedor":1,"id":2}',
        '{"id":null,"serviceId":3,"idProveedor":1}',
        "{}",
    ]
    messages_df = messages(spark, routes.SERVICES.queue, bodies)
    assert column(validate_messages(messages_df), "key_name") == [
        "idProveedor",
        "serviceid",
        None,
    ]
    declared_key_route = routes.SERVICES.with_key("id")
    assert column(validate_messages(messages_df, [declared_key_route]), "key_name") == [
        "id",
        None,
        None,
    ]
    with pytest.raises(ValueError, match="not a column"):
        routes.SERVICES.with_key("pais")


def test_schemas_can_be_extended_with_other_types(spark):
    route = routes.INTERESTS.with_columns(
        price=DoubleType(), paid=BooleanType(), day=DateType()
    )
    bodies = ['{"price":9.5,"paid":true,"day":"2025-03-03"}', '{"day":"soon"}']
    validated_df = validate_messages(messages(spark, route.queue, bodies), [route])
    assert column(validated_df, "reason") == [None, "bad_type"]
    changes_df = to_changes(validated_df, route).select("price", "paid", "day")
    assert_same_rows(changes_df, [(9.5, True, date(2025, 3, 3))])


# Synthetic adversarial inputs: unpaired surrogates in keys, deep nesting and extreme numbers.
def test_excessive_nesting_is_rejected_to_avoid_stack_overflow(spark):
    bodies = [
        '{"a":' * depth + "1" + "}" * depth for depth in (MAX_DEPTH, MAX_DEPTH + 1)
    ]
    messages_df = make_df(
        spark, "messages", make_message_rows(*(("any", body) for body in bodies))
    )
    assert dict(decode(messages_df).select("seq", "status").collect()) == {
        1: "ok",
        2: "invalid_json",
    }


ADVERSARIAL_VALUES = [
    '{"\\ud800":1,"a":2,"id":3}',
    '[{"\\ud800":1,"\\ud801":2}]',
    '"\\ud800\\u0000"',
    *("[" * depth + "]" * depth for depth in (990, 998, 999, 1000, 50_000)),
    '{"id":' * 990 + "1" + "}" * 990,
    *["1e999999999", "-1e-999999999", "9" * 39, "9" * 5000, "0." + "0" * 37 + "1"],
    '"' + "\\n" * 200_000 + '"',
]


def test_adversarial_bodies_do_not_crash_jobs(spark, tmp_path):
    fields = [
        (routes.PROVIDERS.queue, "usuarios"),
        (routes.PROVIDERS.queue, "id"),
        (routes.SEARCHES.queue, "intereses"),
        (routes.SERVICE_PREFERENCE_QUEUE, "_idServicio"),
        (routes.SERVICE_PREFERENCE_QUEUE, "preferencia"),
    ]
    inputs = [
        (q, encode_json_layers(f'{{"{name}":{v}}}', 2))
        for q, name in fields
        for v in ADVERSARIAL_VALUES
    ]
    tables_dir = write_tables(tmp_path, messages=make_message_rows(*inputs))
    accepted_df = jobs.detect_key(spark, tables_dir)
    rejected_df = jobs.rejected_messages(spark, tables_dir)
    assert len(accepted_df.collect()) + len(rejected_df.collect()) == len(inputs)
    assert jobs.clean_message_fields(spark, tables_dir).collect()
    assert jobs.schema_drift_report(spark, tables_dir).collect()
    assert jobs.flatten_service_preferences(spark, tables_dir).collect()
