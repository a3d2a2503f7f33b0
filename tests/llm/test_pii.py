"""All addresses, numbers and account names in these tests are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, load
from tourmart.llm.jobs import personal_data_report
from tourmart.llm.pii import find_personal_data, redact
from tourmart.llm.pii_rules import find_base_spans

TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    "_",
    " ",
    "+",
    "(",
    "1",
    "25",
    "256",
    "007",
    "1.2.",
    "b@c.d",
]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 (555) 010-0100"]


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_card_number(match):
        weighted = (
            d * (1 + n % 2) for n, d in enumerate(reversed(extract_digits(match)))
        )
        return (
            12 <= len(extract_digits(match)) <= 19
            and sum(d - 9 * (d > 9) for d in weighted) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_linear_scan_matches_reference_regexes(text):
    assert find_base_spans(text) == reference_spans(text)


def test_long_non_matching_input_avoids_quadratic_time():
    assert find_base_spans("a" * 10**6 + "@ " + "1" * 10**6 + " +1" + "(" * 10**6) == []
    assert find_base_spans("9" * 10**4 + ".1.1.1") == []


def make_bootstrapping_corpus():
    """Build texts where seed matches bootstrap one pattern, whose matches bootstrap a second."""
    handles = [f"user_{n}x9" for n in range(8)]
    return [
        *(f"é contact: person{n}@example.org" for n in range(60)),
        *(f"Contact: {handle}" for handle in handles),
        *(f"signed {handle}" for handle in handles),
        "signed never_seen7",
        *(f"model AB-{n}000" for n in range(30)),
        *(f"model 10.0.0.{n}" for n in range(6)),
        *["spam spam@example.org"] * 50,
        "spam batch_12",
    ]


def get_discovered_identifiers(result):
    spans = ((row.text, span) for row in result.docs.collect() for span in row.spans)
    return {
        text[span.start : span.end] for text, span in spans if span.kind == "identifier"
    }


def test_bootstraps_patterns_from_seeds_iteratively(spark, either_size):
    docs = make_docs_df(spark, make_bootstrapping_corpus())
    handles = {f"user_{n}x9" for n in range(8)}
    assert (
        get_discovered_identifiers(find_personal_data(docs, 0.65, iterations=1))
        == handles
    )
    result = find_personal_data(docs, 0.65)
    assert get_discovered_identifiers(result) == {*handles, "never_seen7"}
    assert {row.pattern for row in result.patterns.collect()} == {
        "contact : _",
        "signed _",
    }


def test_redacts_edge_case_rows_independently(spark):
    cases = [
        *[(1, "😀 a@example.org!", "😀 <email>!")] * 2,
        (1, "at 192.0.2.1", "at <ip>"),
        (None, "4111111111111111@example.org or", "<email> or"),
        (2, "word " * 200_000 + "+1 (555) 010-0100", "word " * 200_000 + "<phone>"),
        *((3, text, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [case[:2] for case in cases])
    )
    result = redact(find_personal_data(docs.withColumn("spans", docs.text)).docs)
    assert_same_rows(result.select("doc_id", "text"), [case[::2] for case in cases])
    assert_conflicting_columns_preserved(result)


def test_empty_input(spark):
    assert find_personal_data(make_docs_df(spark, [])).docs.isEmpty()


def test_personal_data_report_on_sample_documents(spark, medium_tables):
    report = {
        row.doc_id: row for row in personal_data_report(spark, medium_tables).collect()
    }
    for doc in load(medium_tables, "documents"):
        row, spans = report[doc["doc_id"]], reference_spans(doc["text"])
        serialized_spans = ["{}:{}:{}".format(*span) for span in spans]
        kinds = [span[0] for span in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
