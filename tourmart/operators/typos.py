"""Find all string pairs at edit distance 1 without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    substr,
    xxhash64,
)

from tourmart.sources.scratch import materialize

_POSITIONS_PER_BLOCK = 256


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return pairs ``a`` < ``b`` at Levenshtein distance 1 from a single-column DataFrame.

    Such strings have the same prefix and suffix around the edit. Each string is hashed once per
    position, and candidates are joined on that hash. The only false positives are hash collisions,
    which the final Levenshtein check removes.
    """
    distinct_texts = texts.toDF("text").dropna().distinct()
    texts_with_id = materialize(
        distinct_texts.withColumn("id", monotonically_increasing_id()), "texts"
    )
    char_hashes = _deletion_hashes(texts_with_id, width=1)
    gap_hashes = _deletion_hashes(texts_with_id, width=0)
    candidates = (
        char_hashes.join(
            char_hashes.unionByName(gap_hashes).withColumnRenamed("id", "other_id"),
            "spot",
        )
        .filter(col("id") != col("other_id"))
        .select(least("id", "other_id"), greatest("id", "other_id"))
        .toDF("id", "other_id")
        .distinct()
    )
    return (
        candidates.join(texts_with_id, "id")
        .join(texts_with_id.toDF("other", "other_id"), "other_id")
        .filter(levenshtein("text", "other", 1) == 1)
        .select(least("text", "other").alias("a"), greatest("text", "other").alias("b"))
    )


def _deletion_hashes(texts_with_id: DataFrame, width: int) -> DataFrame:
    """Hash the prefix and suffix around each substring of ``width`` characters.

    The text outside each block of positions is hashed once per block to keep long strings cheap.
    """

    def prefix_and_suffix(text_col: str, start_col: str, length: int) -> list[Column]:
        return [
            left(text_col, start_col),
            substr(text_col, col(start_col) + length + 1),
        ]

    def explode_offsets(text_col: str, step: int) -> Column:
        return explode(sequence(lit(0), F.length(text_col) - width, lit(step)))

    block_length = _POSITIONS_PER_BLOCK - 1 + width
    return (
        texts_with_id.filter(F.length("text") >= width)
        .withColumn("start", explode_offsets("text", _POSITIONS_PER_BLOCK))
        .select(
            "id",
            xxhash64(*prefix_and_suffix("text", "start", block_length)).alias(
                "outside"
            ),
            substr("text", col("start") + 1, lit(block_length)).alias("block"),
        )
        .withColumn("offset", explode_offsets("block", 1))
        .select(
            "id",
            xxhash64("outside", *prefix_and_suffix("block", "offset", width)).alias(
                "spot"
            ),
        )
    )
