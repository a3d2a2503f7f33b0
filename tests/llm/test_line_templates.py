import random
import re
from collections import defaultdict
from operator import eq

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, load
from tourmart.llm.jobs import strip_boilerplate
from tourmart.llm.line_templates import drop_recurring_lines, recurring_lines


def brute_force_line_dedup(texts, min_documents=10):
    """Yield each text with its recurring lines removed, and the number of lines removed."""

    def get_line_pattern(line):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
        masked = tuple(None if re.search("[0-9]", token) else token for token in tokens)
        return masked if any(masked) else tuple(tokens)

    buckets = defaultdict(lambda: defaultdict(set))
    recurring_patterns = set()
    for content in texts:
        for pattern in filter(None, map(get_line_pattern, content.split("\n"))):
            buckets[len(pattern), pattern[:2]][pattern].add(content)
    for bucket in buckets.values():
        for pattern in bucket:
            similar_patterns = [
                other
                for other in bucket
                if sum(map(eq, pattern, other)) / len(pattern) >= 0.7
            ]
            if len(set().union(*map(bucket.get, similar_patterns))) >= min_documents:
                recurring_patterns.add(pattern)
    for content in texts:
        lines = content.split("\n")
        retained_lines = [
            line for line in lines if get_line_pattern(line) not in recurring_patterns
        ]
        yield "\n".join(retained_lines), len(lines) - len(retained_lines)


def make_page(n):
    """Return a synthetic page's text and the expected text after boilerplate removal."""
    content_lines = [
        f"Posted by {text(generate_words(n, 6))}",
        "",
        f"{n} {n + 1}",
        "Seen in nine" if n < 9 else "\t",
    ]
    byline = f"Posted by {generate_words(-n, 1)[0]} in the  forum at 12:{n}"
    lines = [f"{n} visitors today", *content_lines, byline, "All rights reserved.\r"]
    return "\n".join(lines), "\n".join(content_lines)


def test_removes_templated_lines_and_preserves_prose(spark, either_size):
    docs = make_docs_df(spark, [make_page(n)[0] for n in range(20)])
    assert_same_rows(
        drop_recurring_lines(docs), [(n, make_page(n)[1], 3) for n in range(20)]
    )


def test_lists_templates_with_document_counts(spark):
    lines_df = recurring_lines(
        make_docs_df(spark, [make_page(n)[0] for n in range(10)])
    )
    templates_df = lines_df.select(
        "line", "template", "documents", "first_id"
    ).distinct()
    assert_same_rows(
        templates_df.drop("template"), [(0, 10, 0), (5, 10, 0), (6, 10, 0)]
    )


@pytest.mark.parametrize("count", [100, 10_000])
def test_removes_two_field_template_at_any_corpus_size(spark, count):
    # The bylines are synthetic.
    choice = random.Random(0).choice
    names = generate_words(1, 50)
    topics = generate_words(2, 50)
    texts = [
        f"Posted by {choice(names)} in {choice(topics)} on our forum\n{n}"
        for n in range(count)
    ]
    expected = [(n, str(n), 1) for n in range(count)]
    assert_same_rows(drop_recurring_lines(make_docs_df(spark, texts)), expected)


def test_counts_similar_lines_regardless_of_which_fields_match(spark):
    rng = random.Random(0)
    values = generate_words(1, 3)
    texts = [
        text(["Filed", "under"], rng.choices(values, k=7)) + f"\n{n}"
        for n in range(200)
    ]
    expected = [(n, *result) for n, result in enumerate(brute_force_line_dedup(texts))]
    assert {n_dropped for *_, n_dropped in expected} == {0, 1}
    assert_same_rows(drop_recurring_lines(make_docs_df(spark, texts)), expected)


def test_edge_case_rows(spark):
    unchanged_rows = [
        (1, "Menu\nfirst"),
        *[(n, "copied article") for n in range(20, 30)],
    ]
    unchanged_rows += enumerate(EDGE_CASE_TEXTS, start=30)
    boilerplate_rows = [
        (2, "Menu\nb"),
        (2, "Menu\nb"),
        (2, "c\nMenu"),
        (None, "d\nMenu"),
    ]
    boilerplate_rows += [(3, "Menu"), (4, "Menu\n" * 50_000 + "e")]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, unchanged_rows + boilerplate_rows)
    )
    result_df = drop_recurring_lines(docs, min_documents=3, keep_first=True)
    cleaned_rows = [
        (2, "b", 1),
        (2, "b", 1),
        (2, "c", 1),
        (None, "d", 1),
        (3, "", 1),
        (4, "e", 50_000),
    ]
    expected = [(*row, 0) for row in unchanged_rows] + cleaned_rows
    assert_same_rows(result_df.select("doc_id", "text", "n_lines_dropped"), expected)
    assert_conflicting_columns_preserved(result_df)


def test_empty_input(spark):
    assert drop_recurring_lines(make_docs_df(spark, [])).isEmpty()


def test_strip_boilerplate_on_sample_documents(spark, medium_tables):
    rows = load(medium_tables, "documents")
    results = brute_force_line_dedup([row["text"] for row in rows])
    expected = [(row["doc_id"], *result) for row, result in zip(rows, results)]
    assert any(n_dropped for *_, n_dropped in expected)
    assert_same_rows(strip_boilerplate(spark, medium_tables), expected)
