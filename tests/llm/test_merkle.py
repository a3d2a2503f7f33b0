from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import make_df
from tourmart.llm.merkle import (
    build_tree,
    compare_documents,
    fingerprint_documents,
    locate_edits,
)

TEXTS = st.lists(
    st.sampled_from(["a", "b.", "é! ", " ", "\n", "\n\n", "😀。", "\r"])
).map("".join)
PARAGRAPHS = [
    f"{text(generate_words(n, 9))}. {text(generate_words(-n, 7))}.\n"
    for n in range(1, 61)
]


@given(TEXTS, TEXTS)
def test_applying_edits_reconstructs_new_text(old, new):
    trees = build_tree(old), build_tree(new)
    assert (trees[0][0] == trees[1][0]) == (old == new)
    edits = list(locate_edits(trees[:1], trees[1:]))
    assert bool(edits) == (old != new)
    for start, end, new_start, new_end in reversed(edits):
        old = old[:start] + new[new_start:new_end] + old[end:]
    assert old == new


def test_insertion_preserves_other_section_hashes():
    old_tree = build_tree("".join(PARAGRAPHS))
    new_tree = build_tree("".join([*PARAGRAPHS[:3], "New.\n", *PARAGRAPHS[3:]]))
    assert len(old_tree[2]) > 8
    assert (
        len({node[0] for node in old_tree[2]} - {node[0] for node in new_tree[2]}) <= 1
    )


def test_comparison_locates_changed_sentence(spark):
    prefix = "".join(PARAGRAPHS[:30])
    suffix = "".join(PARAGRAPHS[30:])
    old = f"{prefix}Old. {suffix}"
    new = f"{prefix}Quite new. {suffix}"
    docs = make_df(spark, "text string, new string, gone string", [(old, new, None)])
    row = compare_documents(docs, same="text", changed="new", gone="gone").first()
    assert row.same == (row.fingerprint, 1.0, [])
    assert row.changed.edits == [
        (len(prefix), len(prefix) + 5, len(prefix), len(prefix) + 11)
    ]
    assert row.changed.likeness == 1 - 16 / len(old + new)
    assert row.gone[1:] == (0.0, [(0, len(old), 0, 0)])


def test_edge_case_rows(spark):
    docs = make_df(
        spark, DOCS_SCHEMA, [(None, content) for content in EDGE_CASE_TEXTS * 2]
    )
    result_df = fingerprint_documents(
        with_conflicting_columns(docs).withColumn("fingerprint", docs.text)
    )
    rows = result_df.collect()
    assert len({row.fingerprint for row in rows}) == len(EDGE_CASE_TEXTS) - 1
    for row in rows:
        assert row.fingerprint == build_tree(row.text or "")[0].hex()
        assert sum(part.length for part in row.paragraphs + row.sections) == 2 * len(
            row.text or ""
        )
    assert_conflicting_columns_preserved(result_df)
    assert fingerprint_documents(make_df(spark, DOCS_SCHEMA, [])).isEmpty()
