"""Document keys, deduplication, and annotation joins that avoid shuffling every text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tourmart.llm.columns import unique_column_name, whole_text
from tourmart.operators.joins import lookup_join
from tourmart.operators.sizing import rows_per_task, repartition_small_input
from tourmart.sources.scratch import materialize

# Broadcast threshold for tables of integer keys, as a multiple of the per-task row limit.
_BROADCAST_LIMIT_FACTOR = 4


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def select_join_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Select an integer key column from a materialized table for a semi or anti join.

    Triggers a count and broadcasts the result if it is small. Otherwise the join shuffles both
    sides.
    """
    return broadcast_if_small(df.select(col(key).alias(alias or key)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized table of a few integer columns and add a broadcast hint if small."""
    return broadcast(df) if _is_broadcastable(df) else df


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= _BROADCAST_LIMIT_FACTOR * rows_per_task(df.sparkSession)


def row_keys(
    id_column: str = "doc_id", text_column: str = "text"
) -> tuple[Column, Column]:
    """Return ``row_key`` and ``text_key``, a composite key hashed from a row's id and text.

    Neither is ever null, so they also work for rows with null or duplicate ids.
    """
    text_key = xxhash64(text_column)
    return xxhash64(text_key, id_column).alias("row_key"), text_key.alias("text_key")


def join_annotations(
    df: DataFrame,
    annotations: DataFrame,
    output_col: str,
    keys: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Left-join the ``note`` column of materialized ``annotations`` by row keys, as ``output_col``.

    If the annotated keys can be broadcast, only the annotated rows are shuffled. Otherwise all rows
    are shuffled once.
    """
    row_key = unique_column_name(df, "row_key")
    text_key = unique_column_name(df, "text_key")
    keyed = df.drop(output_col).withColumns(
        dict(zip((row_key, text_key), keys or row_keys()))
    )
    annotations = annotations.select("row_key", "text_key", "note").toDF(
        row_key, text_key, output_col
    )
    if not _is_broadcastable(annotations):
        return keyed.join(annotations, [row_key, text_key], "left").drop(
            row_key, text_key
        )
    annotated_keys = broadcast(annotations.select(row_key))
    matched = keyed.join(annotated_keys, row_key, "left_semi").join(
        annotations, [row_key, text_key], "left"
    )
    unmatched = keyed.join(annotated_keys, row_key, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True).drop(
        row_key, text_key
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and, for each id, keep the row whose text sorts first."""
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs_with_id
    first_row = min_by(struct("*"), struct("text", to_json(struct("*"))))
    return docs_with_id.groupBy("doc_id").agg(first_row.alias("row")).select("row.*")


def split_exact_duplicates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents with unique ids into canonical documents and their exact duplicates.

    Canonical documents (the lowest id per text) have ``doc_id`` and ``text``. Duplicates have
    ``doc_id`` and ``first_id``, the id of their canonical document.
    """
    texts = repartition_small_input(docs.select("doc_id", whole_text().alias("text")))
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = materialize(texts.select("doc_id", digest), "digests")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n")
    )
    groups = materialize(groups.filter(col("n") > 1).drop("n"), "copied-texts")
    duplicates = lookup_join(digests, groups, "digest").filter(
        col("doc_id") != col("first_id")
    )
    duplicates = materialize(duplicates.select("doc_id", "first_id"), "copies")
    return (
        texts.join(select_join_keys(duplicates, "doc_id"), "doc_id", "left_anti"),
        duplicates,
    )
