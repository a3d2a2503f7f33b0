"""Map spelling variants of categorical values to canonical labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    left,
    length,
    lit,
    max_by,
    nullif,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from tourmart.functions.text import folded
from tourmart.operators.joins import lookup_join
from tourmart.operators.reshape import union_all
from tourmart.operators.typos import find_one_edit_pairs
from tourmart.plans.quality.vocabulary import (
    CLOSED_CATEGORIES,
    WORD_KEY_COLUMNS,
    build_vocabulary,
    normalize_word,
)
from tourmart.sources.scratch import materialize

CATEGORY_COLUMNS = {
    "tourists": ["genero", "pais", "estadoCivil"],
    "searches": ["genero", "estadoCivil"],
    "interests": ["pais"],
    "bookings": ["estado"],
}

# An out-of-vocabulary match target must be this many times as frequent as its typo or abbreviation.
DOMINANCE_RATIO = 20
# Shorter words are too often one edit apart without being typos, e.g. Iran and Iraq.
MIN_TYPO_LENGTH = 5
ABBREVIATION_LENGTHS = (3, 4, 5)

# Labelling rules, from highest to lowest confidence.
RULES = ["vocabulary", "spelling", "ambiguous", "abbreviation", "typo"]


def count_by_normalized_country(tourists: DataFrame) -> DataFrame:
    """Count tourists per country, ignoring case and accents, under the first-sorting spelling."""
    return (
        tourists.groupBy("pais")
        .count()
        .groupBy(folded("pais").alias("folded"))
        .agg(
            F.min("pais").alias("name"),
            F.sum("count").alias("value"),
            count("pais").alias("spellings"),
        )
        .drop("folded")
    )


def count_spellings(
    tables: Mapping[str, DataFrame], categories: Mapping[str, list[str]]
) -> DataFrame:
    """Return the row count (``total``) of each non-null spelling in the categorical columns."""
    counts = union_all(
        tables[name]
        .groupBy(*columns)
        .count()
        .unpivot("count", columns, "category", "spelling")
        for name, columns in categories.items()
    )
    return (
        counts.dropna()
        .groupBy("category", "spelling")
        .agg(F.sum("count").alias("total"))
    )


def assign_category_labels(
    counts: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Add a ``label``, the ``rule`` used and a ``suggestion`` to each ``count_spellings`` row.

    Spellings that differ only in case, accents, spacing or punctuation normalize to one *word*.
    Words from ``build_vocabulary`` get their vocabulary label and are never fuzzy matched; others
    default to their most frequent spelling. Lists are labelled item by item, and blank text gets a
    null label.

    An unknown word may match as an abbreviation or typo of exactly one vocabulary word or much more
    frequent word. Matches to a vocabulary word in a closed category are applied. Any other match
    could mislabel a rare country, so it is only suggested.
    """
    # Lists are delimited by bare commas. A comma followed by a space is part of a name.
    items = counts.withColumn("item", explode(split("spelling", ",(?! )")))
    items = materialize(items.withColumn("word", normalize_word("item")), "spellings")
    words = materialize(
        _direct_labels(items, build_vocabulary(counts.sparkSession, aliases)), "words"
    )
    fuzzy_matches = _fuzzy_match_labels(words).select(
        *WORD_KEY_COLUMNS, struct("*").alias("guess")
    )
    fuzzy_match = col("guess")
    labels = words.join(fuzzy_matches, WORD_KEY_COLUMNS, "left").select(
        *WORD_KEY_COLUMNS,
        when(fuzzy_match["is_safe"], fuzzy_match["label"])
        .otherwise(col("label"))
        .alias("sure"),
        coalesce(fuzzy_match["label"], "label").alias("likely"),
        coalesce(fuzzy_match["rule"], "rule").alias("rule"),
    )

    accepted, suggested = (
        array_join(sort_array(collect_set(n)), ",") for n in ("sure", "likely")
    )
    weakest_rule = max_by("rule", array_position(lit(RULES), col("rule")))
    return (
        lookup_join(items, labels, WORD_KEY_COLUMNS, "left")
        .groupBy("category", "spelling")
        .agg(
            nullif(accepted, lit("")).alias("label"),
            coalesce(weakest_rule, lit("blank")).alias("rule"),
            F.max("total").alias("total"),
            when(suggested != accepted, suggested).alias("suggestion"),
        )
    )


def relabel(
    df: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    apply_suggestions: bool = False,
) -> DataFrame:
    """Apply ``assign_category_labels`` output to the given columns, keeping unmatched values."""
    result = df
    replacement = coalesce("suggestion", "label") if apply_suggestions else col("label")
    for category in categories:
        mapping = labels.filter(col("category") == category).select(
            col("spelling").alias(category),
            struct(replacement.alias("label")).alias("_found"),
        )
        result = lookup_join(result, mapping, category, "left", skewed_like=df)
        label = when(col("_found").isNull(), col(category)).otherwise(
            col("_found.label")
        )
        result = result.withColumn(category, label).select(*df.columns)
    return result


def _direct_labels(items: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return every observed or vocabulary word with its exact-match label and its ``total``."""
    most_frequent = F.min(when(col("total") > 0, struct(-col("total"), trim("item"))))[
        "col2"
    ]
    rule = when(count("known") > 0, "vocabulary").when(F.min("total") == 0, "ambiguous")
    return (
        union_all(
            [items.filter(col("word") != ""), vocabulary.withColumn("total", lit(0))]
        )
        .groupBy(*WORD_KEY_COLUMNS)
        .agg(
            coalesce(F.max("known"), most_frequent).alias("label"),
            rule.otherwise("spelling").alias("rule"),
            F.sum("total").alias("total"),
        )
    )


def _fuzzy_match_labels(words: DataFrame) -> DataFrame:
    """Match unknown words to vocabulary or much more frequent words, dropping ambiguous matches."""
    initials = regexp_replace("word", r"(?<=\S)\S+| ", "")
    short_forms = array(initials, *(left("word", lit(n)) for n in ABBREVIATION_LENGTHS))
    abbreviations = (
        words.select(col("word").alias("meant"), explode(short_forms).alias("word"))
        .filter((length("word") > 1) & (col("word") != col("meant")))
        .withColumn("rule", lit("abbreviation"))
    )
    one_edit_pairs = find_one_edit_pairs(
        words.select("word").filter(length("word") >= MIN_TYPO_LENGTH)
    )
    symmetric_pairs = (
        struct(col(x).alias("meant"), col(y).alias("word")) for x, y in ("ab", "ba")
    )
    typos = one_edit_pairs.select(
        inline(array(*symmetric_pairs)), lit("typo").alias("rule")
    )

    unknown = words.filter(col("rule") == "spelling").select(*WORD_KEY_COLUMNS, "total")
    label_counts = words.groupBy("category", "label").agg(F.sum("total").alias("total"))
    targets = lookup_join(
        words.drop("total"), label_counts, ["category", "label"]
    ).select("category", col("word").alias("meant"), struct("*").alias("target"))
    in_vocabulary = col("target.rule") == "vocabulary"
    is_safe = in_vocabulary & col("category").isin(*CLOSED_CATEGORIES)
    min_target_count = when(in_vocabulary, 1).otherwise(DOMINANCE_RATIO * col("total"))
    is_eligible = is_safe | (col("target.total") >= min_target_count)
    return (
        abbreviations.unionByName(typos)
        .join(unknown, "word")
        .join(targets, ["category", "meant"])
        .filter(is_eligible)
        .groupBy(*WORD_KEY_COLUMNS)
        .agg(
            F.min("target.label").alias("label"),
            F.max("target.label").alias("rival"),
            F.min("rule").alias("rule"),
            bool_or(is_safe).alias("is_safe"),
        )
        .filter(col("label") == col("rival"))
    )
