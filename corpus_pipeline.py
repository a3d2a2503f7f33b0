"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All but the last preserve the input columns, recomputing ``n_chars`` if they modify the text.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tourmart.llm.columns import unique_column_name, word_count
from tourmart.llm.decontamination import decontaminate
from tourmart.llm.documents import read_corpus_table
from tourmart.llm.jaccard import drop_near_duplicates
from tourmart.llm.jobs import SOURCE_WEIGHTS
from tourmart.llm.language import drop_unidentified, fit_languages
from tourmart.llm.line_templates import drop_recurring_lines
from tourmart.llm.mixing import mix_sources, compute_source_targets
from tourmart.sources.scratch import keeps_only_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the labelled documents and drop texts that match no model.

    Null texts and texts without letters are also dropped. A null ``lang`` alone never drops a row.
    """
    return drop_unidentified(docs, fit_languages(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but their first document, and drop documents left blank.

    Duplicate rows and texts that were already null or blank are retained.
    """
    dropped_count_col = unique_column_name(docs, "n_lines_dropped")
    cleaned_df = drop_recurring_lines(docs, keep_first=True, count_as=dropped_count_col)
    return _with_char_count(
        cleaned_df.filter(
            (col(dropped_count_col) == 0) | col("text").rlike(r"\S")
        ).drop(dropped_count_col)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, with one row per id.

    Rows with a null id or no words are never treated as duplicates and are retained.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the benchmark table, and remove matching spans from the rest.

    Each row is evaluated independently; null and empty texts are retained.
    """
    return _with_char_count(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, and shuffle the documents.

    Adds ``size`` (word count), ``epoch``, ``shard`` and ``position``, overwriting them if present.
    A null source is treated as its own source, and a null text has size 0.
    """
    sized_df = docs.withColumn("size", word_count())
    return mix_sources(sized_df, compute_source_targets(sized_df, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("bigint"))
