"""Utilities for merging, measuring and removing text spans. End offsets are exclusive."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    size,
    substr,
    transform,
    when,
)

from tourmart.llm.columns import let, whole_text

WORD_SPANS = "array<struct<start:int,end:int,first_word:int,end_word:int>>"

_PIECE_CHARACTERS = 512


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def words_in(spans: Column) -> Column:
    """Count the words covered by disjoint ``WORD_SPANS``."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )


def cut_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint spans from the text. Offsets are code points of ``whole_text``.

    Spark scans a string from the start to find an offset, so the text is first split into short
    chunks. This keeps the runtime linear regardless of how many spans a long text has.
    """

    def get_gap_start(index: Column) -> Column:
        return coalesce(get(spans, index - 1)["end"], lit(0))

    def concat_gaps(chunks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                (offset / _PIECE_CHARACTERS).cast("int") for offset in (start, end)
            )
            chunk_text = array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return substr(chunk_text, start % _PIECE_CHARACTERS + 1, end - start)

        gaps = transform(
            spans, lambda span, index: slice_text(get_gap_start(index), span["start"])
        )
        tail = slice_text(get_gap_start(size(spans)), size(chunks) * _PIECE_CHARACTERS)
        return concat(array_join(gaps, ""), tail)

    chunks = regexp_extract_all(
        whole_text(text), lit(f"(?s).{{1,{_PIECE_CHARACTERS}}}"), 0
    )
    return when(size(spans) > 0, let(chunks, concat_gaps)).otherwise(text)
