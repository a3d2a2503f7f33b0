import random
from itertools import combinations

import pytest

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
from tourmart.llm import jaccard
from tourmart.llm.jaccard import JaccardJoin, drop_near_duplicates
from tourmart.llm.jobs import near_duplicate_classes


def shingles(content, width):
    words = tokenize_text(content)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, threshold_percent=75, width=5):
    """Return per-document cluster assignments and similarity edges between distinct texts.

    In the edges, each distinct text is represented by its lowest document id.
    """
    shingle_sets = {
        doc_id: shingles(content, width) for doc_id, content in texts.items()
    }
    edges = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _ in edges:
        min_root, max_root = sorted([roots[a], roots[b]])
        roots = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in roots.items()
        }
    canonical_ids = set(
        {texts[doc_id]: doc_id for doc_id in sorted(texts, reverse=True)}.values()
    )
    clusters = [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    ]
    return clusters, [edge for edge in edges if canonical_ids.issuperset(edge[:2])]


def make_edge_case_texts():
    base_words = generate_words(1, 400)
    shared_prefix = generate_words(2, 60)
    long_doc_words = generate_words(3, 30_000)
    return [
        *EDGE_CASE_TEXTS * 2,
        *("One", "a b c d", "A  b\nc d", "a b c", "é b c d e f", "É b c d e f"),
        *(text(base_words[:n]) for n in (33, 44, 34)),
        *(text(base_words[start : start + 100]) for start in range(100, 300, 12)),
        *(text(shared_prefix, generate_words(10 + n, n)) for n in range(4, 30)),
        *(
            text(long_doc_words),
            text(replace_every_nth_word(long_doc_words, 50)),
            text(replace_every_nth_word(long_doc_words, 20, seed=1)),
        ),
        *("ha " * 9, "ha " * 900),
    ]


def test_clusters_and_edges_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_SIDE", 3)
    join = JaccardJoin(make_docs_df(spark, make_edge_case_texts()))
    expected_clusters, expected_edges = brute_force_clusters(
        dict(enumerate(make_edge_case_texts()))
    )
    assert_same_rows(join.classes(), expected_clusters)
    assert_same_rows(join.links(), expected_edges)


@pytest.mark.parametrize("percent", [30, 100])
def test_dense_sets_with_custom_thresholds(spark, percent):
    rng = random.Random(percent)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(150)]
    edges_df = JaccardJoin(make_docs_df(spark, texts), percent, width=1).links()
    assert_same_rows(
        edges_df, brute_force_clusters(dict(enumerate(texts)), percent, width=1)[1]
    )


@pytest.mark.parametrize("quoted_first", [False, True])
def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, quoted_first
):
    pair_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    base_words = generate_words(1, 150)
    texts = [
        text(base_words[: n % 150], [f"edit{n}"], base_words[n % 150 :])
        for n in range(600)
    ]
    first_text = text(generate_words(2, 200), base_words if quoted_first else [])
    clusters_df = JaccardJoin(
        make_docs_df(spark, [first_text, first_text + " too", *texts])
    ).classes()
    assert_same_rows(clusters_df.groupBy("component_id").count(), [(0, 2), (2, 600)])
    assert sum(pair_counts) < (6 if quoted_first else 2) * len(texts)


def test_keeps_one_row_per_cluster(spark, as_if_large):
    words_a = generate_words(1, 80)
    words_b = generate_words(2, 80)
    rows = [
        *[(1, text(words_a))] * 2,
        (2, text(words_a, ["more"])),
        *[(3, "b " + text(words_b)), (3, "a"), (4, text(words_b))],
        *[(None, text(words_a))] * 2,
        *[(5, None), (6, None)],
        *[(n, text(words_a)) for n in range(10, 40)],
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[4:10]])
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input(spark):
    assert JaccardJoin(make_docs_df(spark, [])).classes().isEmpty()


def test_near_duplicate_classes_on_sample_documents(spark, small_tables):
    texts = {row["doc_id"]: row["text"] for row in load(small_tables, "documents")}
    assert_same_rows(
        near_duplicate_classes(spark, small_tables), brute_force_clusters(texts)[0]
    )
