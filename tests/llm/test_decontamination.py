import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, load
from tourmart.llm.decontamination import (
    _find_hits,
    _build_window_index,
    decontaminate,
    find_contamination,
)
from tourmart.llm.jobs import contamination_report
from tourmart.llm.words import PUNCTUATION_LOWERCASE_TABLE, TokenizedTexts

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = generate_words(1, 30)
BENCHMARK_ITEMS = [
    (2, text(QUESTION)),
    (10, text(QUESTION[5:20])),
    (3, "Short, item!"),
    (3, "Short, item!"),
]
BENCHMARK_ITEMS += [(3, "second text"), (4, None), (5, "?!"), (None, "no id"), (6, "É")]


def brute_force_contamination(docs, items):
    def tokenize(content):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (content or "").translate(ASCII_LOWERCASE_MAP),
        )

    window_index = {}
    for item_id, words in ((item_id, tokenize(content)) for item_id, content in items):
        for n in range(max(len(words) - 12, bool(words))):
            window_index.setdefault(tuple(words[n : n + 13]), set()).add(item_id)
    widths = set(map(len, window_index))
    for doc_id, words in ((doc_id, tokenize(content)) for doc_id, content in docs):
        hit_positions, matched_item_ids = set(), set()
        for width in widths:
            for n in range(len(words) - width + 1):
                if window_item_ids := window_index.get(tuple(words[n : n + width])):
                    hit_positions.update(range(n, n + width))
                    matched_item_ids |= window_item_ids - {None}
        item_ids = tuple(sorted(map(str, matched_item_ids)))
        yield doc_id, len(words), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 40], ids=["whole", "in-parts"])
def test_contamination_matches_brute_force(spark, broadcast_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            text(QUESTION[:12]),
            text(QUESTION[12:]),
            "-\n".join(QUESTION[3:19]).replace("a", "A"),
        ),
        *(text(QUESTION[:13], generate_words(2, n)) for n in (247, 248, 100_000)),
        *("short", "item", "a SHORT_item, short item; second text", "no id", "é", "É"),
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id")]
    contamination_df = find_contamination(
        make_df(spark, DOCS_SCHEMA, rows),
        make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        broadcast_bytes=broadcast_bytes,
    )
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in contamination_df.collect()
    ]
    assert_same_rows(actual, list(brute_force_contamination(rows, BENCHMARK_ITEMS)))


def test_hash_collisions_do_not_cause_false_hits(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "_hash", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    window_index = _build_window_index(
        pa.table({"item_id": ["1", "2"], "text": ["b c", "x y"]}), 13
    )
    words = TokenizedTexts(pa.array(["a b c d"]), PUNCTUATION_LOWERCASE_TABLE)
    assert _find_hits(words, window_index) == ([[(1, 3)]], [{"1"}])


def test_drops_contaminated_rows_and_removes_remaining_spans(spark):
    clean_text = text(generate_words(2, 100))
    texts = [
        f"😀 Short item. {clean_text} short item",
        text(QUESTION),
        clean_text,
        None,
    ]
    cleaned_df = decontaminate(
        with_conflicting_columns(make_docs_df(spark, texts)),
        make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(0, f"😀 . {clean_text} "), (2, clean_text), (3, None)],
    )
    assert_conflicting_columns_preserved(cleaned_df)


def test_empty_tables(spark):
    cleaned_df = decontaminate(
        make_docs_df(spark, ["a"]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert cleaned_df.collect() == [(0, "a")]
    assert decontaminate(
        make_docs_df(spark, []), make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).isEmpty()


def test_contamination_report_on_sample_documents(spark, medium_tables):
    docs = [(row["doc_id"], row["text"]) for row in load(medium_tables, "documents")]
    items = [tuple(row.values()) for row in load(medium_tables, "benchmark")]
    expected = [
        (
            *id_and_counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *id_and_counts, item_ids, contaminated in brute_force_contamination(
            docs, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(contamination_report(spark, medium_tables), expected)
