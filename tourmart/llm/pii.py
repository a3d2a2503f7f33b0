"""Detect personal data (PII) by bootstrapping from fixed-format kinds.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. Their surrounding words
form context patterns, which other identifier-like tokens also match. Patterns and values form a
bipartite graph that is scored iteratively: a pattern's confidence comes from the trust scores of
its distinct values, and a new value's trust score is the confidence of its best accepted pattern.
Every token that matches an accepted pattern is reported.

Values are hashed before they leave their task, and every graph step is a join or a count.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tourmart.llm.batches import apply_arrow_udf
from tourmart.llm.columns import whole_text
from tourmart.llm.documents import join_annotations, row_keys
from tourmart.llm.pii_rules import (
    BASE_KINDS,
    PREFILTER_PATTERN,
    find_base_spans,
    candidates,
    extract_context_patterns,
)
from tourmart.operators.joins import lookup_join
from tourmart.operators.sizing import repartition_small_input
from tourmart.sources.scratch import materialize

DISCOVERED_KIND = "identifier"

_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"
_MENTIONS_SCHEMA = (
    "array<struct<kind:string,start:int,end:int,value:string,patterns:array<string>>>"
)


@dataclass(frozen=True)
class PersonalData:
    """PII detection result: ``docs`` annotated with ``spans``, and the accepted ``patterns``.

    A span has ``kind``, ``start`` and ``end`` (code point offsets, end-exclusive). Spans are sorted
    by start, then in ``BASE_KINDS`` order. Discovered spans have the kind ``identifier`` and never
    overlap another span. Each ``pattern`` has a ``confidence`` and a ``support``.
    """

    docs: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    min_confidence: float = 0.7,
    min_support: int = 5,
    iterations: int = 3,
) -> PersonalData:
    """Find seed PII in each ``text``, plus identifiers discovered in up to ``iterations`` rounds.

    A pattern is accepted if at least ``min_support`` distinct trusted values match it, and
    ``sum(trust) / (distinct values + 1)`` is at least ``min_confidence``. Duplicate rows therefore
    add no evidence. A null text has no spans. Each row gets the spans of its own text, even if its
    id is null or duplicated.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    prefiltered = repartition_small_input(docs.select("doc_id", "text")).filter(
        col("text").rlike(PREFILTER_PATTERN)
    )
    extracted = prefiltered.select(
        *row_keys(),
        apply_arrow_udf(_extract_mentions, _MENTIONS_SCHEMA, whole_text()).alias(
            "found"
        ),
    )
    mentions = extracted.select("row_key", "text_key", inline("found"))
    mentions = materialize(mentions.withColumn("value", xxhash64("value")), "mentions")

    is_seed = col("kind") != DISCOVERED_KIND
    pattern_mentions = mentions.withColumn("pattern", explode("patterns"))
    edges = pattern_mentions.groupBy("pattern", "value").agg(
        F.max(is_seed).alias("is_seed")
    )
    patterns = _bootstrap_patterns(
        materialize(edges, "edges"), min_confidence, min_support, iterations
    )

    discovered = lookup_join(
        pattern_mentions.filter(~is_seed), patterns, "pattern", "left_semi"
    )
    kind_rank = array_position(lit(list(BASE_KINDS)), col("kind"))
    sorted_spans = sort_array(
        collect_set(struct("start", kind_rank.alias("rank"), "end", "kind"))
    )
    spans = transform(
        sorted_spans, lambda span: struct(span["kind"], span["start"], span["end"])
    )
    annotations = (
        mentions.filter(is_seed)
        .unionByName(discovered.drop("pattern"))
        .groupBy("row_key", "text_key")
        .agg(spans.cast(_SPANS_SCHEMA).alias("note"))
    )
    annotated_docs = join_annotations(docs, materialize(annotations, "spans"), "spans")
    return PersonalData(
        annotated_docs.withColumn(
            "spans", coalesce("spans", array().cast(_SPANS_SCHEMA))
        ),
        patterns,
    )


def redact(annotated_docs: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with a ``<kind>`` placeholder, and drop the ``spans`` column.

    Overlapping spans are merged and take the first span's kind. Null texts stay null.
    """

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    has_spans = size("spans") > 0
    redacted = apply_arrow_udf(
        lambda texts, spans: list(
            map(redact_text, texts.to_pylist(), spans.to_pylist())
        ),
        "string",
        whole_text(when(has_spans, col("text"))),
        "spans",
    )
    text = when(has_spans, redacted).otherwise(col("text"))
    return annotated_docs.withColumn("text", text).drop("spans")


def _extract_mentions(texts: pa.Array) -> list[list[tuple]]:
    rows = []
    for text in texts.to_pylist():
        spans = find_base_spans(text)
        spans += [(DISCOVERED_KIND, *span) for span in candidates(text, spans)]
        rows.append(
            [
                (
                    kind,
                    start,
                    end,
                    text[start:end],
                    extract_context_patterns(text, start, end),
                )
                for kind, start, end in spans
            ]
        )
    return rows


def _bootstrap_patterns(
    edges: DataFrame, min_confidence: float, min_support: int, iterations: int
) -> DataFrame:
    def select_confident_patterns(scored_edges: DataFrame) -> DataFrame:
        trust = when(col("is_seed"), 1.0).otherwise(col("trust")).cast("decimal(7,6)")
        pattern_scores = scored_edges.groupBy("pattern").agg(
            (F.sum(trust) / (count("*") + 1)).cast("double").alias("confidence"),
            count(trust).alias("support"),
        )
        meets_thresholds = (col("confidence") >= min_confidence) & (
            col("support") >= min_support
        )
        return materialize(pattern_scores.filter(meets_thresholds), "patterns")

    patterns = select_confident_patterns(
        edges.withColumn("trust", lit(None).cast("double"))
    )
    pattern_count = 0
    for _ in range(iterations - 1):
        prev_count = pattern_count
        pattern_count = patterns.count()
        if pattern_count == prev_count:
            break
        matched_edges = lookup_join(edges.filter(~col("is_seed")), patterns, "pattern")
        value_scores = materialize(
            matched_edges.groupBy("value").agg(F.max("confidence").alias("trust")),
            "trust",
        )
        patterns = select_confident_patterns(
            lookup_join(edges, value_scores, "value", "left")
        )
    return patterns
