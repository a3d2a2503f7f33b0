"""Jobs that run the corpus operators on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    monotonically_increasing_id,
    sha2,
    size,
    transform,
)

from tourmart.llm.capture_index import index_captures
from tourmart.llm.columns import word_count
from tourmart.llm.decontamination import find_contamination
from tourmart.llm.documents import read_corpus_table
from tourmart.llm.jaccard import similarity_classes
from tourmart.llm.language import fit_languages, identify_languages
from tourmart.llm.line_templates import drop_recurring_lines
from tourmart.llm.mixing import mix_sources, compute_source_targets, join_by_source
from tourmart.llm.passages import drop_repeated_passages
from tourmart.llm.pii import DISCOVERED_KIND, find_personal_data
from tourmart.llm.pii_rules import BASE_KINDS
from tourmart.llm.warc import read_warc, write_warc
from tourmart.operators.sizing import repartition_small_input
from tourmart.sources.scratch import materialize, scratch_path

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def archive_pages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and list the captures in index order."""
    path = output_dir or scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, tables_dir, "pages"), path)
    index = index_captures(read_warc(spark, path, payloads=False))
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*record_columns, "url_key", "position")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's shingle count and the lowest id in its near-duplicate cluster."""
    return similarity_classes(read_corpus_table(spark, tables_dir, "documents"))


def strip_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents from each document's text."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return drop_recurring_lines(docs.select("doc_id", "text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict for all of them."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_languages(docs.filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the PII in each document.

    ``spans`` lists all matches as ``kind:start:end``; ``base_sha256`` hashes the fixed-format ones.
    """

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    base_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return find_personal_data(docs).docs.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def strip_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove long passages that also occur in an earlier document from each document's text."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return drop_repeated_passages(docs.select("doc_id", "text"))


def mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    docs = repartition_small_input(read_corpus_table(spark, tables_dir, "documents"))
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"))
    doc_sizes = materialize(
        doc_sizes.withColumn("row", monotonically_increasing_id()), "sizes"
    )
    targets = compute_source_targets(doc_sizes, SOURCE_WEIGHTS)
    sampled_sizes = (
        mix_sources(doc_sizes, targets).groupBy("row").agg(F.sum("size").alias("taken"))
    )
    return (
        join_by_source(doc_sizes, targets, "own")
        .join(sampled_sizes, "row", "left")
        .select("doc_id", "size", "own.source_size", "own.target", "taken", "source")
        .fillna(0, ["taken"])
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, with a hash of the matched item ids."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, tables_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
