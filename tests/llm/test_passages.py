import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    replace_every_nth_word,
    make_docs_df,
    generate_words,
    text,
    with_conflicting_columns,
    tokenize_text,
)
from tests.support import assert_same_rows, make_df, load
from tourmart.llm.chaining import (
    GAP_COST,
    align,
    chain_matches,
    merge_overlapping_matches,
)
from tourmart.llm.jobs import strip_repeated_passages
from tourmart.llm.passages import drop_repeated_passages, find_repeated_passages

MATCHES = st.sets(
    st.tuples(st.integers(0, 90), st.integers(0, 90), st.integers(1, 9)),
    min_size=1,
    max_size=8,
)


@given(MATCHES.map(sorted))
def test_first_chain_has_highest_score_of_all_subsets(matches):
    def score_chain(chain):
        gaps = [b[axis] - a[axis] - a[2] for a, b in pairwise(chain) for axis in (0, 1)]
        return (
            -1
            if min(gaps, default=0) < 0
            else sum(m[2] for m in chain) - GAP_COST * sum(gaps)
        )

    chains = list(chain_matches(matches))
    subsets = (
        subset for n in range(len(matches)) for subset in combinations(matches, n + 1)
    )
    assert score_chain(chains[0]) == pytest.approx(max(map(score_chain, subsets)))
    assert sorted(match for chain in chains for match in chain) == matches


def test_merges_overlapping_matches_on_same_diagonal():
    match_arrays = map(np.array, ([0, 2, 8, 20, 1], [5, 7, 13, 25, 0], [8, 3, 4, 2, 8]))
    assert merge_overlapping_matches(*match_arrays) == [
        (0, 5, 12),
        (1, 0, 8),
        (20, 25, 2),
    ]


def test_alignment_spans_small_edits_but_not_unrelated_text():
    source = list(range(200))
    words = [
        *source[:30],
        -1,
        -2,
        *source[30:50],
        *source[53:80],
        *range(-50, -10),
        *source[120:],
    ]
    passages = align(words, source, [(10, 10, 8), (80, 3, 8), (129, 130, 8)], 50, 0.8)
    assert passages == [(0, 79, 0, 80, 77), (119, 199, 120, 200, 80)]


def find_exact_repeat_positions(texts, ngram_size):
    """Map each document ID to the word positions covered by n-grams also found in a lower ID."""
    seen, repeats = set(), {}
    for doc_id in sorted(texts):
        words = tokenize_text(texts[doc_id])
        ngrams = [
            tuple(words[n : n + ngram_size]) for n in range(len(words) - ngram_size + 1)
        ]
        repeats[doc_id] = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(ngram_size)
        }
        seen.update(ngrams)
    return repeats


def get_removed_positions(row):
    return {
        n for span in row.removed_spans for n in range(span.first_word, span.end_word)
    }


def test_traces_exact_and_fuzzy_passages_to_first_document(spark, either_size):
    passage = generate_words(1, 50)
    long_passage = generate_words(2, 300)
    texts = [
        text(passage[:35], generate_words(3, 20)),
        text(generate_words(4, 20), passage[15:]),
        text(generate_words(5, 10), passage, generate_words(6, 10), long_passage),
        text(generate_words(7, 5), passage).upper().replace("É", "é"),
        text(passage[:49], generate_words(8, 30)),
        text(
            generate_words(9, 7),
            replace_every_nth_word(long_passage, 25)[:290],
            generate_words(10, 30),
        ),
        *(text(generate_words(20 + n, 9), passage) for n in range(20)),
    ]
    expected = [(3, 2, 5, 55, 10, 60, 50), (5, 2, 7, 297, 70, 360, 279)]
    expected += [(n, 2, 9, 59, 10, 60, 50) for n in range(6, 26)]
    assert_same_rows(find_repeated_passages(make_docs_df(spark, texts)), expected)


def test_passage_offsets_are_correct_in_long_documents(spark):
    filler = generate_words(1, 9000)
    passages = [generate_words(n, 60) for n in (2, 3)]
    texts = [text(filler[:3000], passages[0], filler[3000:], passages[1])]
    texts += [
        text(generate_words(4, 2000), passages[1], generate_words(5, 700)),
        text(passages[0]),
    ]
    expected = [(1, 0, 2000, 2060, 9060, 9120, 60), (2, 0, 0, 60, 3000, 3060, 60)]
    assert_same_rows(find_repeated_passages(make_docs_df(spark, texts)), expected)


def test_finds_near_duplicates_down_to_identity_threshold(spark):
    # The near-duplicates are synthetic.
    texts, expected = [], []
    for n, (length, edit_interval) in enumerate(
        product((53, 61, 101), (4, 5, 6, 8, 10, 12, 20))
    ):
        passage = generate_words(n, length)
        texts += [
            text(passage),
            text(replace_every_nth_word(passage, edit_interval, n)),
        ]
        if edit_interval > 4:
            expected.append(
                (
                    2 * n + 1,
                    2 * n,
                    0,
                    length,
                    0,
                    length,
                    length - length // edit_interval,
                )
            )
    assert_same_rows(find_repeated_passages(make_docs_df(spark, texts)), expected)


def test_alignment_counts_short_matches_between_edits():
    source = list(range(50))
    words = [-1 if n in range(1, 20, 2) else n for n in source]
    assert align(words, source, [(30, 30, 3)], 50, 0.8) == [(0, 50, 0, 50, 40)]


@pytest.mark.parametrize("scraps", [1, 12])
def test_finds_near_duplicate_despite_earlier_partial_matches(spark, scraps):
    # The fragments and the near-duplicate are synthetic.
    passage = generate_words(1, 60)
    texts = [text([f"a{n}"], passage[:35]) for n in range(scraps)]
    texts += [text(passage[15:], [f"b{n}"]) for n in range(scraps)]
    texts += [text(passage), text(replace_every_nth_word(passage, 31))]
    expected = [(2 * scraps + 1, 2 * scraps, 0, 60, 0, 60, 59)]
    assert_same_rows(find_repeated_passages(make_docs_df(spark, texts)), expected)


def test_passage_extends_far_beyond_last_seed(spark):
    # The edited tail is synthetic and shares no three consecutive words with the original.
    head = generate_words(1, 1000)
    tail = generate_words(2, 902)
    docs = make_docs_df(
        spark, [text(head, tail), text(head, replace_every_nth_word(tail, 3))]
    )
    result = drop_repeated_passages(docs).select("doc_id", "n_words_removed")
    assert_same_rows(result, [(0, 0), (1, 1902)])


def test_removes_all_exact_repeats_among_shared_fragments(spark):
    rng = random.Random(0)
    fragments = [generate_words(n, rng.randint(1, 12)) for n in range(6)]
    texts = [text(*rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(200)]
    repeats = find_exact_repeat_positions(dict(enumerate(texts)), 24)
    for row in drop_repeated_passages(
        make_docs_df(spark, texts), min_words=24
    ).collect():
        assert repeats[row.doc_id] <= get_removed_positions(row)


def test_edge_case_rows(spark):
    passage = text(generate_words(1, 60))
    long_passage = text(generate_words(2, 40_000))
    cases = [
        *[(1, passage, passage)] * 2,
        *[(2, f"😀 {passage}\nend", "😀 \nend")] * 2,
        *[(3, f"a {passage}", "a "), (3, f"b b {passage}", f"b b {passage}")],
        *[(None, passage, passage), (4, passage, "")],
        *[(5, long_passage, long_passage), (6, f"{long_passage} more", " more")],
        *[(7, "ha " * 60, "ha " * 60), (8, "ha " * 500, " ")],
        *(
            (n, content, content)
            for n, content in enumerate(EDGE_CASE_TEXTS * 2, start=10)
        ),
    ]
    result = drop_repeated_passages(
        with_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, [case[:2] for case in cases])
        )
    )
    assert_same_rows(result.select("doc_id", "text"), [case[::2] for case in cases])
    assert_conflicting_columns_preserved(result)


def test_empty_input(spark):
    assert drop_repeated_passages(make_docs_df(spark, [])).isEmpty()


def test_strip_repeated_passages_on_sample_documents(spark, medium_tables):
    texts = {row["doc_id"]: row["text"] for row in load(medium_tables, "documents")}
    long_repeats = find_exact_repeat_positions(texts, 50)
    short_repeats = find_exact_repeat_positions(texts, 8)
    assert any(long_repeats.values())
    for row in strip_repeated_passages(spark, medium_tables).collect():
        removed, words = get_removed_positions(row), tokenize_text(texts[row.doc_id])
        assert long_repeats[row.doc_id] <= removed and len(removed) <= 2 * len(
            short_repeats[row.doc_id]
        )
        assert tokenize_text(row.text) == [
            word for n, word in enumerate(words) if n not in removed
        ]
        assert row.n_words_removed == len(removed)
