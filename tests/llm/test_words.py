import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import make_docs_df, tokenize_text
from tourmart.llm.batches import apply_arrow_udf
from tourmart.llm.columns import whole_text
from tourmart.llm.spans import merge_ranges
from tourmart.llm.words import WHITESPACE_LOWERCASE_TABLE, TokenizedTexts

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "😀", " ", "\n", "\0", " ", "b" * 8, "c" * 63]
)


@given(st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join), max_size=5))
def test_token_counts_hashes_and_spans_match_reference(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), WHITESPACE_LOWERCASE_TABLE)
    expected = [word for text in texts for word in tokenize_text(text)]
    assert tokenized.counts.tolist() == [len(tokenize_text(text)) for text in texts]
    assert (
        len(set(zip(expected, tokenized.hashes)))
        == len(set(expected))
        == len(set(tokenized.hashes))
    )
    for text_index, text in enumerate(texts):
        for word_index, word in enumerate(tokenize_text(text)):
            start, end, *_ = tokenized.span(text_index, word_index, word_index + 1)
            assert tokenize_text(text[start:end]) == [word] and end - start == len(word)


def test_merges_overlapping_and_adjacent_ranges():
    assert merge_ranges([(5, 6), (0, 3), (1, 2), (3, 4)]) == [(0, 4), (5, 6)]


def test_large_batches_are_split_and_reassembled_in_order(spark):
    docs = make_docs_df(spark, [str(n) * 300_000 for n in range(10)]).coalesce(1)
    batch_info = apply_arrow_udf(
        lambda texts: [(text[0], len(texts)) for text in texts.to_pylist()],
        "digit string, rows int",
        "text",
    )
    for doc_id, (digit, batch_size) in docs.select("doc_id", batch_info).collect():
        assert digit == str(doc_id) and batch_size <= 3


def test_invalid_utf8_is_decoded_with_replacement_characters(spark):
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert invalid_df.select(whole_text()).first()[0] == "a�b"
