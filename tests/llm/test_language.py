import math
import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import make_df
from tourmart.llm.documents import read_corpus_table
from tourmart.llm.jobs import document_languages
from tourmart.llm.kneser_ney import (
    Grams,
    estimate,
    surprisal,
    build_word_character_mask,
)
from tourmart.llm.language import drop_unidentified, fit_languages, identify_languages

LABELLED_SCHEMA = "text string, lang string"
# Two synthetic languages that share an alphabet but differ in character order.
SYLLABLES = {
    "ka": ["ka", "lo", "mi", "kalo", "tu"],
    "ak": ["ak", "ol", "im", "olak", "ut"],
}


def generate_sentence(lang, seed, words=30):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(words))


@pytest.fixture(scope="module")
def fitted(spark):
    rows = [
        (generate_sentence(lang, n), lang) for lang in SYLLABLES for n in range(200)
    ]
    return fit_languages(
        make_df(
            spark, LABELLED_SCHEMA, [*rows, (None, "ka"), ("42", "digits"), ("x", None)]
        )
    )


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / 4096
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n_singletons, n_doubletons = (list(counts.values()).count(n) for n in (1, 2))
    discount = min(
        max(n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.25), 0.9
    )
    discounted_count = max(counts[ngram] - discount, 0)
    return (
        (discounted_count + discount * len(context_counts) * lower_order_prob)
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_hashed_model_matches_reference_kneser_ney():
    ngrams = Grams.of(
        pa.array(["Abra, cadabra!", "", "7", "barbará abra"]),
        3,
        build_word_character_mask(),
    )
    padded_texts = "  abra cadabra ", "  barbará abra "
    counts = Counter(
        text[n : n + 3] for text in padded_texts for n in range(len(text) - 2)
    )
    assert (
        Counter("".join(map(chr, row)) for row in ngrams.distinct[ngrams.codes])
        == counts
    )
    assert ngrams.lengths.tolist() == [13, 0, 0, 13]

    query_ngrams = [*counts, "abz", "zab", "zzz", "rba"]
    model = estimate(ngrams.distinct, np.bincount(ngrams.codes))
    bits = surprisal(
        model, np.array([list(map(ord, ngram)) for ngram in query_ngrams], np.uint32)
    )
    assert bits.tolist() == pytest.approx(
        [-math.log2(reference_probability(counts, ngram)) for ngram in query_ngrams]
    )
    all_continuations = np.array(
        [[ord("a"), ord("b"), n] for n in range(4096)], np.uint32
    )
    assert np.exp2(-surprisal(model, all_continuations)).sum() == pytest.approx(1)


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, fitted):
    known_language_rows = [
        (generate_sentence(lang, -n, words=8 * n), lang)
        for lang in SYLLABLES
        for n in range(1, 30)
    ]
    noise = "".join(random.Random(0).choices(ascii_lowercase + "   ", k=300))
    docs = make_df(
        spark,
        LABELLED_SCHEMA,
        [*known_language_rows, (noise, None), ("Совсем другой язык", None)],
    )
    for row in identify_languages(docs, fitted).collect():
        assert row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
        assert (
            row.rejected
            if row.lang is None
            else row.lang_pred == row.lang and not row.rejected
        )
    assert drop_unidentified(docs, fitted).count() == len(known_language_rows)


def test_edge_case_rows(spark, fitted):
    texts = [
        None,
        "",
        "12 + 34 😀",
        generate_sentence("ak", 0, words=200_000).upper(),
    ] * 2
    result_df = identify_languages(
        with_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, [(None, t) for t in texts])
        ),
        fitted,
    )
    prediction_counts = Counter(
        result_df.select("lang_pred", "score", "rejected").collect()
    )
    assert prediction_counts == {("und", 0.0, True): 6, ("ak", 1.0, False): 2}
    assert_conflicting_columns_preserved(result_df)
    assert identify_languages(make_docs_df(spark, []), fitted).isEmpty()


def test_breaks_ties_alphabetically_and_respects_max_ngrams(spark):
    tied_models = fit_languages(
        make_df(spark, LABELLED_SCHEMA, [("same words", "b"), ("same words", "a")]),
        max_ngrams=6,
    )
    assert [len(model[-1][0][0]) for model in tied_models.models.value.values()] == [
        3,
        3,
    ]
    row = identify_languages(make_docs_df(spark, ["words"]), tied_models).first()
    assert (row.lang_pred, row.score, row.rejected) == ("a", 0.5, False)


def test_without_labels_nothing_is_identified_or_rejected(spark):
    empty_models = fit_languages(make_df(spark, LABELLED_SCHEMA, []))
    row = identify_languages(make_docs_df(spark, ["a"]), empty_models).first()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, False)


def test_held_out_accuracy_on_sample_documents(spark, medium_tables):
    labels_df = read_corpus_table(spark, medium_tables, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        document_languages(spark, medium_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    rate_exprs = (
        avg(expr(condition).cast("int"))
        for condition in ("lang = lang_pred", "rejected")
    )
    accuracy, rejection_rate = held_out_df.agg(*rate_exprs).first()
    assert accuracy > 0.97 and rejection_rate < 0.03
