import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import make_df, load
from tourmart.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, small_tables):
    benchmark_text = load(small_tables, "benchmark")[0]["text"]
    clean_texts = {n: text(generate_words(n, 120)) for n in range(150)}
    texts = {
        n: f"{content}\nPage {n} of our site" for n, content in clean_texts.items()
    }
    texts |= {200: "Совсем другой язык", 201: "12 34", 202: None, 203: ""}
    texts |= {
        204: f"{clean_texts[7]} abc",
        205: clean_texts[8],
        206: f"{text(generate_words(-1000, 250))} {benchmark_text}",
    }
    rows = [
        (n, content, "made-up" if n < 200 else None, "ab"[n % 2])
        for n, content in texts.items()
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[3], (None, clean_texts[9])])
    )

    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, small_tables), name)
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name] = sorted(
            r.doc_id
            for r in docs.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        )
        docs = output_df
    assert dropped_ids == {
        "language_id": [200, 201, 202, 203],
        "line_dedup": [],
        "near_duplicates": [3, 204, 205],
        "decontamination": [206],
    }
    expected_texts = clean_texts | {0: texts[0], None: clean_texts[9]}
    assert {r.doc_id: (r.text, r.n_chars) for r in docs.collect()} == {
        n: (t, len(t)) for n, t in expected_texts.items()
    }

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    sampled_sizes = dict(mixed_df.groupBy("source").sum("size").collect())
    assert sampled_sizes == pytest.approx({"a": 5920, "b": 11840, None: 360}, abs=60)
    assert_conflicting_columns_preserved(mixed_df)


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, small_tables, name, stage
):
    rows = [(None,), *enumerate(EDGE_CASE_TEXTS)] * 2
    expected_count = {"language_id": 6, "near_duplicates": 8}.get(name, len(rows))
    assert (
        stage(spark, make_df(spark, DOCUMENTS_SCHEMA, rows), small_tables).count()
        == expected_count
    )
    assert stage(spark, make_df(spark, DOCUMENTS_SCHEMA, []), small_tables).isEmpty()


def test_pipeline_produces_deduplicated_mix_from_sample_documents(spark, small_tables):
    docs = (
        corpus_pipeline.run(spark, small_tables)
        .select("doc_id", "text")
        .distinct()
        .collect()
    )
    assert (
        len({row.text for row in docs})
        == len(docs)
        > len(load(small_tables, "documents")) / 2
    )
