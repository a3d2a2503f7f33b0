"""Detect and remove benchmark contamination in training documents.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. The hashes of
the benchmark items' word windows are broadcast, so documents are scanned without a shuffle. Every
hash match is verified against the item's actual words.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, octet_length, pmod, xxhash64

from tourmart.llm.batches import apply_arrow_udf
from tourmart.llm.columns import unique_column_name, whole_text
from tourmart.llm.spans import WORD_SPANS, cut_spans, merge_ranges, words_in
from tourmart.llm.words import (
    PUNCTUATION_LOWERCASE_TABLE,
    TokenizedTexts,
    iter_ngram_hashes,
)
from tourmart.operators.sizing import repartition_small_input
from tourmart.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
BROADCAST_TEXT_BYTES = 8 << 20

# A prefilter on the hashes' leading bits lets most windows skip the binary search.
_FLAGS_PER_WINDOW = 16
_SCAN_RESULT_SCHEMA = (
    f"struct<n_words:bigint,spans:{WORD_SPANS},item_ids:array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to each row.

    ``benchmark`` has ``item_id`` and ``text``. A window is any ``window`` consecutive words of an
    item, or the whole item if it is shorter. A document word is a hit if it is part of a matching
    window. A document is contaminated if it has a hit and at least ``percent`` percent of its words
    are hits. ``item_ids`` lists the distinct ids of the matched items as sorted strings.

    Null texts have no words. Items with a null id produce hits but are not listed. Each row is
    evaluated independently, regardless of its id. A benchmark larger than ``broadcast_bytes`` is
    broadcast in chunks, with one scan per chunk and the same result.
    """
    result_col = unique_column_name(docs, "found")
    scan_result = col(result_col)
    output_columns = {
        "n_words": scan_result["n_words"],
        "n_hit": words_in(scan_result["spans"]),
        "hit_spans": scan_result["spans"],
        "item_ids": scan_result["item_ids"],
        "contaminated": _is_contaminated(scan_result, percent),
    }
    return (
        _scan_for_contamination(docs, benchmark, result_col, window, broadcast_bytes)
        .withColumns(output_columns)
        .drop(result_col)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and remove matched spans from the rest."""
    result_col = unique_column_name(docs, "found")
    scan_result = col(result_col)
    scanned = _scan_for_contamination(
        docs, benchmark, result_col, window, broadcast_bytes
    )
    uncontaminated = scanned.filter(~_is_contaminated(scan_result, percent))
    return uncontaminated.withColumn(
        "text", cut_spans(col("text"), scan_result["spans"])
    ).drop(result_col)


def _is_contaminated(scan_result: Column, percent: int) -> Column:
    hit_count = words_in(scan_result["spans"])
    return (hit_count > 0) & (100 * hit_count >= percent * scan_result["n_words"])


def _scan_for_contamination(
    docs: DataFrame, benchmark: DataFrame, result_col: str, window: int, max_bytes: int
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), whole_text().alias("text")
    ).distinct()
    docs = repartition_small_input(docs).withColumn(
        result_col, lit(None).cast(_SCAN_RESULT_SCHEMA)
    )
    for i, chunk in enumerate(_split_by_size(items, max_bytes)):
        if i:
            docs = materialize(docs, "scanned")
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_window_index(chunk.toArrow(), window)
        )
        docs = docs.withColumn(result_col, _add_hits(col(result_col), broadcast_index))
    return docs


def _split_by_size(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition items into chunks of at most ``max_bytes``, excluding each one's largest item."""
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    n_chunks = 1
    while True:
        chunk_id = pmod(xxhash64("item_id", "text"), n_chunks)
        chunk_sizes = items.groupBy(chunk_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        if chunk_sizes.filter(col("bytes") > max_bytes).isEmpty():
            return [items.filter(chunk_id == i) for i in range(n_chunks)]
        n_chunks *= 2


def _build_window_index(items: pa.Table, window: int) -> dict:
    """Build a hash-sorted index of windows, each with its item and byte range in ``buffer``."""
    words = TokenizedTexts(items["text"], PUNCTUATION_LOWERCASE_TABLE)
    widths = np.minimum(words.counts, window)[words.owners]
    window_starts = np.flatnonzero(words.remaining >= widths)
    widths = widths[window_starts]
    hashes = np.empty(len(window_starts), np.uint64)
    for width, ngram_hashes in zip(
        range(1, window + 1), iter_ngram_hashes(words.hashes)
    ):
        hashes[widths == width] = ngram_hashes[window_starts[widths == width]]

    flag_bits = (_FLAGS_PER_WINDOW * (len(hashes) + 1)).bit_length()
    flags = np.zeros(1 << flag_bits, bool)
    flags[hashes >> (64 - flag_bits)] = True
    order = np.argsort(hashes)
    return {
        "widths": set(widths.tolist()),
        "flags": flags,
        "flag_shift": 64 - flag_bits,
        "hashes": hashes[order],
        "starts": words.starts[window_starts[order]],
        "ends": words.ends[(window_starts + widths - 1)[order]],
        "items": words.owners[window_starts[order]],
        "buffer": words.buffer,
        "item_ids": items["item_id"].to_pylist(),
    }


def _add_hits(previous_result: Column, broadcast: Broadcast) -> Column:
    def scan_batch(texts: pa.Array, previous_results: pa.Array) -> list:
        words = TokenizedTexts(texts, PUNCTUATION_LOWERCASE_TABLE)
        ranges, item_ids = _find_hits(words, broadcast.value)
        for text_idx, result in enumerate(previous_results.to_pylist()):
            if result:
                ranges[text_idx] += [
                    (span["first_word"], span["end_word"]) for span in result["spans"]
                ]
                item_ids[text_idx].update(result["item_ids"])
        return [
            (
                count,
                [words.span(text_idx, *hit) for hit in merge_ranges(ranges[text_idx])],
                sorted(item_ids[text_idx] - {None}),
            )
            for text_idx, count in enumerate(words.counts.tolist())
        ]

    return apply_arrow_udf(
        scan_batch, _SCAN_RESULT_SCHEMA, whole_text(), previous_result
    )


def _find_hits(words: TokenizedTexts, index: dict) -> tuple[list[list], list[set]]:
    """Return the word ranges of matching windows and the matched item ids for each text."""

    @cache
    def find_matching_items(phrase: bytes, low: int, high: int) -> frozenset:
        entries = zip(
            *(index[field][low:high] for field in ("items", "starts", "ends"))
        )
        return frozenset(
            index["item_ids"][item]
            for item, start, end in entries
            if index["buffer"][start:end].split() == phrase.split()
        )

    ranges = [[] for _ in words.counts]
    item_sets = [set() for _ in words.counts]
    max_width = max(index["widths"], default=0)
    for width, ngram_hashes in zip(
        range(1, max_width + 1), iter_ngram_hashes(words.hashes)
    ):
        if width not in index["widths"]:
            continue
        passes_prefilter = index["flags"][ngram_hashes >> index["flag_shift"]]
        window_starts = np.flatnonzero(passes_prefilter & (words.remaining >= width))
        lows = np.searchsorted(index["hashes"], ngram_hashes[window_starts])
        highs = np.searchsorted(
            index["hashes"], ngram_hashes[window_starts], side="right"
        )
        candidates = [
            window_starts,
            words.owners[window_starts],
            words.positions[window_starts],
            lows,
            highs,
        ]
        for window_start, text_idx, position, low, high in np.column_stack(candidates)[
            lows < highs
        ].tolist():
            if items := find_matching_items(
                words.phrase(window_start, width), low, high
            ):
                ranges[text_idx].append((position, position + width))
                item_sets[text_idx].add(items)
    return ranges, [set().union(*sets) for sets in item_sets]
