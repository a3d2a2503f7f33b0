import random

from pyspark.sql.functions import col, lit

from tests.support import make_df
from tourmart.llm.spans import cut_spans

TEXT_WITH_SPANS_SCHEMA = "text string, spans array<struct<start:int,end:int>>"


def cut(df):
    return [
        text for (text,) in df.select(cut_spans(col("text"), col("spans"))).collect()
    ]


def test_cut_spans_matches_python_slicing(spark):
    rng, rows, expected = random.Random(1), [], []
    for length in [1, 511, 512, 513, 1024, 3000] * 8:
        text = "".join(rng.choices("ab é😀\n\r\0", k=length))
        boundaries = sorted(
            {0, min(512, length), length, *rng.choices(range(length), k=4)}
        )
        spans = [span for span in zip(boundaries, boundaries[1:]) if rng.random() < 0.5]
        rows.append((text, spans))
        removed = {pos for span in spans for pos in range(*span)}
        expected.append(
            "".join(char for pos, char in enumerate(text) if pos not in removed)
        )
    assert cut(make_df(spark, TEXT_WITH_SPANS_SCHEMA, rows)) == expected


def test_texts_without_spans_are_unchanged(spark):
    assert cut(
        make_df(spark, TEXT_WITH_SPANS_SCHEMA, [(None, []), ("", []), ("a", None)])
    ) == [None, "", "a"]


def test_invalid_utf8_byte_counts_as_one_character(spark):
    df = make_df(spark, TEXT_WITH_SPANS_SCHEMA, [("", [(2, 3)])])
    # The invalid UTF-8 is synthetic.
    assert cut(df.withColumn("text", lit(b"\xf0abcd").cast("string"))) == ["\ufffdacd"]


def test_long_text_with_many_spans(spark):
    spans = [(start, start + 3) for start in range(0, 5_000_000, 50)]
    text = ("cut" + "é" * 47) * len(spans)
    assert cut(make_df(spark, TEXT_WITH_SPANS_SCHEMA, [(text, spans)])) == [
        "é" * 47 * len(spans)
    ]
