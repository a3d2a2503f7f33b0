"""Remove boilerplate lines, including variants that differ by a date, name or counter.

Lines are parsed like log messages, using a fixed-depth tree (He et al., "Drain", ICWS 2017).
Tokens containing a digit are masked as variables, and the token count and leading tokens select a
leaf. Within a leaf, lines are similar if enough fields match. Log parsers cluster lines one at a
time, which is order-dependent and requires a whole leaf in one partition. Here a line is recurring
if enough documents contain a similar line, so adding documents never reduces its support.

A line's template is the minimum required number of its fields, taking the most frequent in the
leaf. Lines with the same template are all similar, so a count per template resolves most of them.
The rest are compared pairwise.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_size,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    explode_outer,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tourmart.llm.batches import apply_arrow_udf, group_values_by_row, to_struct_array
from tourmart.llm.columns import let, unique_column_name, whole_text
from tourmart.llm.documents import join_annotations, select_join_keys, row_keys
from tourmart.llm.words import WHITESPACE_TABLE, GOLDEN_GAMMA, TokenizedTexts, mix64
from tourmart.operators.joins import lookup_join
from tourmart.operators.ranking import top_per_group
from tourmart.operators.reshape import union_all
from tourmart.operators.sizing import repartition_small_input
from tourmart.sources.scratch import keeps_only_result, materialize

MIN_DOCUMENTS = 10
DEPTH = 2
SIMILARITY = 0.7

_WILDCARD = np.uint64(0)


@keeps_only_result
def recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    depth: int = DEPTH,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Return one row per line with an exact or similar match in at least ``min_documents`` texts.

    The first ``depth`` tokens select the leaf. Two lines in a leaf are similar if the fraction of
    matching tokens is at least ``similarity``. Lines are split on line feeds and tokens on ASCII
    whitespace; matching is case-sensitive. Blank lines have no template, and lines made up entirely
    of numbers are matched literally.

    The output has ``doc_id``, the row keys, ``line`` (zero-based), ``template`` (a hash), and the
    template's ``documents`` count and ``first_id`` (lowest document id). If the template alone is
    in too few documents, ``first_id`` is the lowest id among the similar lines counted.
    """
    texts = repartition_small_input(docs.select("doc_id", "text"))
    is_frequent = col("documents") >= min_documents
    doc_count = count_distinct("text_key").alias("documents")
    doc_aggs = doc_count, F.min("doc_id").alias("first_id")

    parsed = texts.select("doc_id", *row_keys(), _parse_lines(depth).alias("lines"))
    lines = materialize(parsed.select("*", inline("lines")).drop("lines"), "lines")
    frequent_leaves = materialize(
        lines.groupBy("leaf").agg(doc_count).filter(is_frequent), "leaves"
    )
    frequent_leaves = select_join_keys(frequent_leaves, "leaf")
    lines = materialize(
        lines.join(frequent_leaves, "leaf", "left_semi").drop("leaf"), "crowded-lines"
    )

    tokens = texts.select(inline(_parse_lines(depth, with_tokens=True))).drop("line")
    shapes = tokens.join(frequent_leaves, "leaf", "left_semi").distinct()
    shapes = materialize(
        shapes.join(lines.groupBy("shape").agg(*doc_aggs), "shape"), "shapes"
    )
    templates = materialize(
        _extract_templates(shapes, min_documents, similarity), "templates"
    )

    lines = lookup_join(lines, templates.select("shape", "template"), "shape")
    lines = materialize(lines, "template-lines")
    template_counts = materialize(
        lines.groupBy("template").agg(*doc_aggs), "template-counts"
    )
    shapes_with_counts = lookup_join(
        templates.select("shape", "template"), template_counts, "template"
    )
    shapes_with_counts = materialize(shapes_with_counts, "counted-shapes")
    rare_shapes = shapes_with_counts.filter(~is_frequent).drop("first_id")
    recurring = _filter_by_similar_support(rare_shapes, templates, lines, min_documents)
    recurring = materialize(
        shapes_with_counts.filter(is_frequent).unionByName(recurring), "recurring"
    )
    return lookup_join(lines.drop("template"), recurring, "shape").select(
        "template", "doc_id", "row_key", "text_key", "line", "documents", "first_id"
    )


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    depth: int = DEPTH,
    similarity: float = SIMILARITY,
    keep_first: bool = False,
    count_as: str = "n_lines_dropped",
) -> DataFrame:
    """Remove the ``recurring_lines`` from each ``text``, and count them in column ``count_as``.

    With ``keep_first``, the document with the lowest id keeps a template's lines, preserving one
    copy of a heavily duplicated article. No rows are dropped, even if their text becomes empty, and
    null text stays null. Exact copies and duplicate rows count as one document and get the same
    edits. Rows with null or duplicate ids are edited based on their own text.
    """
    lines = recurring_lines(docs, min_documents, depth, similarity)
    if keep_first:
        lines = lines.filter(~col("doc_id").eqNullSafe(col("first_id")))
    annotations = lines.groupBy("row_key", "text_key").agg(
        collect_set("line").alias("note")
    )
    temp_col = unique_column_name(docs, "dropped")
    dropped_indices = col(temp_col)

    def remove_lines(text_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(text_lines) - 1), dropped_indices
        )
        return array_join(
            transform(retained_indices, lambda index: text_lines[index]), "\n"
        )

    cleaned_text = let(split("text", "\n"), remove_lines)
    output_columns = {
        "text": when(dropped_indices.isNull(), col("text")).otherwise(cleaned_text),
        count_as: coalesce(array_size(dropped_indices), lit(0)).cast("bigint"),
    }
    return (
        join_annotations(docs, materialize(annotations, "dropped-lines"), temp_col)
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _extract_templates(
    shapes: DataFrame, min_documents: int, similarity: float
) -> DataFrame:
    """Compute the ``template`` of each ``shape`` with at least ``needed`` shared fields.

    ``fields`` lists the shared fields in descending order of frequency.
    """
    min_matches = greatest(ceil(size("tokens") * similarity - 1e-9), lit(1)).cast("int")
    shape_cols = "shape", "documents", "first_id", "needed"
    fields = shapes.withColumn("needed", min_matches).select(
        "leaf", *shape_cols, posexplode("tokens")
    )
    fields = fields.select(*shape_cols, xxhash64("leaf", "pos", "col").alias("field"))
    support = fields.groupBy("field").agg(F.sum("documents").alias("support"))
    shared_fields = materialize(
        support.filter(col("support") >= min(2, min_documents)), "shared-fields"
    )
    ranked_fields = sort_array(collect_list(struct("support", "field")), asc=False)[
        "field"
    ]
    return (
        lookup_join(fields, shared_fields, "field")
        .groupBy(*shape_cols)
        .agg(ranked_fields.alias("fields"))
        .filter(size("fields") >= col("needed"))
        .withColumn("template", xxhash64(F.slice("fields", 1, col("needed"))))
    )


def _filter_by_similar_support(
    rare_shapes: DataFrame, templates: DataFrame, lines: DataFrame, min_documents: int
) -> DataFrame:
    """Keep ``rare_shapes`` with similar lines in ``min_documents`` texts, adding ``first_id``.

    Uses prefix filtering: similar shapes must share a field outside the ``needed - 1`` most
    frequent of each. The first pass checks only the lowest-id candidates per field, which resolves
    large clusters without generating all pairs. Unresolved shapes are compared with all candidates.
    """
    blocking_key = explode(F.slice("fields", col("needed"), size("fields"))).alias(
        "field"
    )
    all_candidates = templates.select(
        col("shape").alias("other"), "first_id", blocking_key
    )
    initial_candidates = top_per_group(
        all_candidates, ["field"], [asc("first_id"), asc("other")], min_documents
    )

    # Shapes that already meet the threshold don't need their text keys collected.
    low_support_shapes = templates.filter(col("documents") < min_documents).select(
        "shape"
    )
    lines_by_shape = lookup_join(
        lines, low_support_shapes, "shape", "left_semi"
    ).groupBy("shape")
    candidate_details = templates.join(
        lines_by_shape.agg(collect_set("text_key").alias("texts")), "shape", "left"
    )
    candidate_details = candidate_details.withColumnsRenamed(
        {"shape": "other", "fields": "other_fields"}
    )
    candidate_details = materialize(
        candidate_details.drop("needed", "template"), "shape-texts"
    )
    support = greatest(F.max("documents"), count_distinct("text_key")).alias("reached")

    unresolved = templates.join(
        select_join_keys(rare_shapes, "shape"), "shape", "left_semi"
    )
    results = []
    for candidates in (initial_candidates, all_candidates):
        pairs = (
            unresolved.select("shape", blocking_key)
            .join(candidates, "field")
            .select("shape", "other")
        )
        supported_shapes = materialize(
            pairs.distinct()
            .join(candidate_details, "other")
            .join(unresolved.select("shape", "fields", "needed"), "shape")
            .filter(size(array_intersect("fields", "other_fields")) >= col("needed"))
            .select(
                "shape",
                "documents",
                "first_id",
                explode_outer("texts").alias("text_key"),
            )
            .groupBy("shape")
            .agg(support, F.min("first_id").alias("first_id"))
            .filter(col("reached") >= min_documents)
            .drop("reached"),
            "similar-shapes",
        )
        results.append(supported_shapes)
        unresolved = unresolved.join(
            select_join_keys(supported_shapes, "shape"), "shape", "left_anti"
        )
    return rare_shapes.join(union_all(results), "shape")


def _parse_lines(depth: int, with_tokens: bool = False) -> Column:
    """Parse a text into non-blank lines, with hashes of their ``leaf`` and masked ``shape``."""

    def parse_batch(texts: pa.Array) -> pa.Array:
        text_lines = pc.split_pattern(texts, "\n")
        words = TokenizedTexts(text_lines.flatten(), WHITESPACE_TABLE)
        digit_offsets = np.flatnonzero(words.bytes - np.uint8(ord("0")) < 10)
        is_variable = np.zeros(len(words.hashes), bool)
        is_variable[np.searchsorted(words.ends, digit_offsets, side="right")] = True
        is_variable &= (words.sum_per_text(~is_variable) > 0)[words.owners]
        tokens = np.where(is_variable, _WILDCARD, words.hashes)

        fields = mix64(tokens + (words.positions + 1).astype(np.uint64) * GOLDEN_GAMMA)
        prefix_hashes = words.sum_per_text(fields * (words.positions < depth))
        row_indices = pc.list_parent_indices(text_lines).to_numpy()
        lines = {
            "line": np.arange(len(row_indices))
            - text_lines.offsets.to_numpy()[row_indices],
            "leaf": mix64(prefix_hashes + words.counts.astype(np.uint64)).view(
                np.int64
            ),
            "shape": words.sum_per_text(fields).view(np.int64),
        }
        if with_tokens:
            lines["tokens"] = pa.ListArray.from_arrays(
                words.bounds, tokens.astype(np.int32)
            )
        has_tokens = words.counts > 0
        return group_values_by_row(
            to_struct_array(**lines).filter(has_tokens),
            row_indices[has_tokens],
            len(texts),
        )

    line_schema = "line:int,leaf:bigint,shape:bigint" + (
        ",tokens:array<int>" if with_tokens else ""
    )
    return apply_arrow_udf(parse_batch, f"array<struct<{line_schema}>>", whole_text())
