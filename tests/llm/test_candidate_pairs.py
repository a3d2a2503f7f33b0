"""Test that passage search prunes candidate pairs without missing any that share a passage.

The texts that repeat a single word are synthetic.
"""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import make_docs_df, generate_words, text
from tests.support import assert_same_rows, make_df
from tourmart.llm import passages
from tourmart.llm.chaining import (
    align,
    find_diagonal_matches,
    merge_overlapping_matches,
    may_align,
)
from tourmart.llm.seeding import max_gap_words, choose_seeding_params, find_word_runs
from tourmart.llm.shared_seeds import trace_seed_sources

RUNS = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(1, 20)), min_size=1, max_size=6
)


def test_single_word_runs_avoid_all_pairs_alignment(spark, monkeypatch):
    texts = [f"a{n} ha ha ha b{n} " + "ho " * 30 for n in range(10)]
    texts += ["ha " * length for length in (*range(25, 45), 90, *range(50, 70))]
    pair_counts, original_align = [], passages._align

    def align_spy(pairs, *args):
        pair_counts.append(pairs.filter("doc_id >= 10").count())
        return original_align(pairs, *args)

    monkeypatch.setattr(passages, "_align", align_spy)
    passages_df = passages.find_repeated_passages(make_docs_df(spark, texts))
    expected = [(31 + n, 30, 0, 50 + n) for n in range(20)]
    assert_same_rows(
        passages_df.select("doc_id", "source_id", "first_word", "end_word"), expected
    )
    assert sum(pair_counts) < 2 * len(texts)


def test_runs_among_unrelated_words_avoid_all_pairs_alignment(spark, monkeypatch):
    texts = [
        text(generate_words(n, 8), ["ha"], generate_words(100 + n, 4), ["ha"] * 30)
        for n in range(40)
    ]
    texts += [
        text(generate_words(200 + n, 12), ["ha"] * 30, generate_words(300 + n, 12))
        for n in range(40)
    ]
    texts += [text([f"a{n}"], ["ha"] * 30, ["ho"] * 25) for n in range(2)]
    pair_counts, original_align = [], passages._align

    def align_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_align(pairs, *args)

    monkeypatch.setattr(passages, "_align", align_spy)
    passages_df = passages.find_repeated_passages(make_docs_df(spark, texts))
    assert_same_rows(passages_df, [(81, 80, 1, 56, 1, 56, 55)])
    assert sum(pair_counts) < 2 * len(texts)


@given(RUNS, RUNS, st.integers(3, 30), st.integers(3, 30), st.booleans())
def test_alignment_extends_past_runs_only_with_shared_exit(
    tail, source_tail, n, m, reverse
):
    encoded_texts = [[(0, n), *tail], [(0, m), *source_tail]]
    words, source = (np.repeat(*np.array(runs).T).tolist() for runs in encoded_texts)
    if reverse:
        words, source = words[::-1], source[::-1]
    word_runs = find_word_runs(
        choose_seeding_params(50, 0.8),
        max_gap_words(16, 0.5),
        pa.array([words, source]),
    )
    doc_run, source_run = (runs[-reverse] for runs in word_runs.to_pylist())
    match = np.array(
        [
            [
                doc_run["at"],
                source_run["at"],
                doc_run["length"] - 2,
                source_run["length"] - 2,
            ]
        ]
    )
    matches = merge_overlapping_matches(*find_diagonal_matches(*match.T, 3))
    if set(doc_run["exits"]).isdisjoint(source_run["exits"]):
        unrelated = [word and 9 for word in source]
        assert align(words, source, matches, 16, 0.5) == align(
            words, unrelated, matches, 16, 0.5
        )


def test_chains_short_runs_into_one_passage(spark):
    texts = [f"a{n} " + "ha " * 30 for n in range(10)] + [
        "ho " * 30 + f"b{n}" for n in range(10)
    ]
    texts += ["ha " * 25 + f"{gap_word} " * 10 + "ho " * 25 for gap_word in "xy"]
    passages_df = passages.find_repeated_passages(make_docs_df(spark, texts))
    assert_same_rows(passages_df, [(21, 20, 0, 60, 0, 60, 50)])


@given(RUNS, RUNS, st.sampled_from([0.5, 0.8, 1.0]))
def test_alignment_prefilter_has_no_false_negatives(
    doc_runs, source_runs, min_identity
):
    words, source = (np.repeat(*np.array(runs).T) for runs in (doc_runs, source_runs))
    starts = [
        np.flatnonzero(np.diff(tokens, prepend=9)).tolist()
        for tokens in (words, source)
    ]
    matches = [
        (offset, source_offset, 1)
        for offset in starts[0]
        for source_offset in starts[1]
    ]
    if align(words.tolist(), source.tolist(), matches, 16, min_identity):
        assert may_align(words, source, 16, min_identity)


def test_traces_seeds_to_first_occurrence_across_buckets(spark):
    rng = random.Random(0)
    doc_ids = [2**63 - 1, *range(40), -(2**63)]
    seeds_by_doc = {
        n: list(enumerate(rng.choices([0] * 200 + [*range(300)], k=20)))
        for n in doc_ids
    }
    seeds = sorted(
        (n, offset, seed) for n in doc_ids for offset, seed in seeds_by_doc[n]
    )
    counts = Counter(row[2] for row in seeds)
    first_occurrences = {row[2]: row[:2] for row in seeds[::-1]}
    expected = [
        (*row, *first_occurrences[row[2]], counts[row[2]])
        for row in seeds
        if counts[row[2]] > 1
    ]
    seeds_df = make_df(
        spark,
        "doc_id bigint, seeds array<struct<at:int,seed:bigint>>",
        seeds_by_doc.items(),
    )
    schema = "seeds array<struct<at:int,seed:bigint,source_id:bigint,source_at:int,holders:int>>"
    traced_df = trace_seed_sources(
        seeds_df, lambda _, doc_seeds: [doc_seeds], schema, at_once=50
    )
    assert_same_rows(traced_df.selectExpr("doc_id", "inline(seeds)"), expected)
