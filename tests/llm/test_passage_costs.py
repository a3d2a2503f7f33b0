"""Fragments shared by many documents must not inflate the cost of the passage search.

All texts are synthetic.
"""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import octet_length

from tests.llm.corpus import replace_every_nth_word, make_docs_df, generate_words, text
from tests.support import assert_same_rows, make_df, settings
from tourmart.llm import chaining, passages
from tourmart.llm.seeding import WORD_DTYPE, _hash_contexts
from tourmart.llm.shared_seeds import trace_seed_sources
from tourmart.operators.sizing import BYTES_PER_TASK_SETTING, bucket_count


@pytest.fixture
def aligned(monkeypatch):
    """Record the document pairs passed to alignment during a test."""
    rows, original_align = [], passages._align

    def spy_align(pairs, *args):
        rows.extend(pairs.collect())
        return original_align(pairs, *args)

    monkeypatch.setattr(passages, "_align", spy_align)
    return rows


def test_shared_fragment_yields_one_match_and_short_texts_skip_alignment(
    spark, aligned
):
    fragment = generate_words(0, 30)
    texts = [
        text(generate_words(10 + n, 20), fragment, generate_words(30 + n, 20))
        for n in range(12)
    ]
    texts += [text([f"a{n}"], fragment) for n in range(12)]
    assert passages.find_repeated_passages(make_docs_df(spark, texts)).isEmpty()
    pairs = {(row.doc_id, row.source_id) for row in aligned}
    assert pairs == {
        (doc_id, source_id) for doc_id in range(12) for source_id in range(doc_id)
    }
    assert {len(row.matches) for row in aligned} == {1}


def test_finds_late_source_when_candidates_are_joined_in_batches(spark, monkeypatch):
    monkeypatch.setattr(passages, "_LEAST_PAIRS_AT_ONCE", 200)
    monkeypatch.setattr(passages, "_HOLDERS_PER_TEXT", 2)
    monkeypatch.setattr(passages, "BLOCK_SIZE", 4)
    passage = generate_words(1, 60)
    texts = [text(generate_words(10 + n, 20), passage[:35]) for n in range(9)]
    texts += [text(passage[15:], generate_words(30 + n, 20)) for n in range(9)]
    texts += [
        text(generate_words(2, 100), passage),
        text(replace_every_nth_word(passage, 31)),
    ]
    result = passages.find_repeated_passages(make_docs_df(spark, texts))
    assert_same_rows(result, [(19, 18, 0, 60, 100, 160, 59)])


def test_context_hash_is_stable_across_batches():
    def hash_context(*texts):
        last_index = np.array([len(texts) - 1])
        return _hash_contexts(
            pa.array(texts), last_index, np.array([4]), np.array([3]), 2
        ).item()

    words = list(range(10))
    assert (
        hash_context(words)
        == hash_context([7] * 5, words)
        == hash_context([-1, *words[1:]])
    )
    assert hash_context(words) != hash_context([*words[:8], -1, 9])


def test_failed_extension_is_not_repeated_for_each_diagonal(monkeypatch):
    calls, original_resume = [], chaining._resume

    def spy_resume(*args):
        calls.append(args)
        return original_resume(*args)

    monkeypatch.setattr(chaining, "_resume", spy_resume)
    words = [0] * 30 + [1, 1, 1, 0, 2]
    source = [0] * 400
    assert (
        chaining.align(
            words, source, [(0, source_pos, 30) for source_pos in range(370)], 50, 0.8
        )
        == []
    )
    assert len(calls) < 50


def test_traces_marked_seeds_without_stored_hashes(spark):
    rng = random.Random(0)
    ids = [2**63 - 1, *range(40), -(2**63)]
    words = {n: rng.choices([0] * 10 + [*range(-8, 8)], k=21) for n in ids}
    marks = {n: rng.choices([0, 1, 1], k=20) for n in ids}
    locations = sorted((n, pos) for n in ids for pos in range(20) if marks[n][pos])
    seeds = {(n, pos): tuple(words[n][pos : pos + 2]) for n, pos in locations}
    counts = Counter(seeds.values())
    first_locations = {seeds[loc]: loc for loc in locations[::-1]}
    expected = [
        (*loc, *first_locations[seed], counts[seed])
        for loc, seed in seeds.items()
        if counts[seed] > 1
    ]
    rows = [
        (n, sum(marks[n]), bytes(marks[n]), np.array(words[n], WORD_DTYPE).tobytes())
        for n in ids
    ]
    marked_df = make_df(
        spark, "doc_id bigint, n_seeds int, marks binary, words binary", rows
    )
    schema = "seeds array<struct<at:int,source_id:bigint,source_at:int,holders:int>>"
    traced_df = trace_seed_sources(
        marked_df, lambda _, doc_seeds: [doc_seeds], schema, at_once=50, seed_words=2
    )
    assert_same_rows(traced_df.selectExpr("doc_id", "inline(seeds)"), expected)


def test_bucket_count_measures_input_of_unknown_size(spark):
    docs = spark.sparkContext.parallelize([("x" * 1000,)] * 5).toDF("text string")
    with settings(spark, {BYTES_PER_TASK_SETTING: 5}):
        assert bucket_count(docs, octet_length("text")) == 1000
