"""Item and itemset analyses of interests, which the fixed reports treat as unparsed strings."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    posexplode,
    size,
    sort_array,
)

from tourmart.functions.text import parse_list_items
from tourmart.operators.joins import lookup_join
from tourmart.operators.reshape import computed_once, union_all
from tourmart.sources.scratch import materialize

MIN_SUPPORT = Fraction(1, 500)
MIN_CONFIDENCE = Fraction(1, 5)
MIN_SUPPORT_COUNT = 2


def count_item_demand(searches: DataFrame, interests: DataFrame) -> DataFrame:
    """Count the searches, declarations and distinct declaring countries for each item."""
    search_counts = searches.groupBy("intereses").agg(count("*").alias("searched"))
    declaration_counts = interests.groupBy("intereses", "pais").agg(
        count("*").alias("declared")
    )
    count_columns = ["searched", "declared"]
    return (
        union_all([search_counts, declaration_counts])
        .fillna(0, count_columns)
        .withColumn("item", explode(parse_list_items("intereses")))
        .groupBy("item")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            count_distinct("pais").alias("countries"),
        )
    )


def baskets(searches: DataFrame) -> DataFrame:
    """Parse each distinct ``intereses`` into ``items``, with its search count as ``total``.

    Empty baskets are dropped.
    """
    counts = searches.groupBy("intereses").agg(count("*").alias("total"))
    parsed = computed_once(
        counts.withColumn("items", parse_list_items("intereses")), "items"
    )
    return parsed.filter(size("items") > 0)


def mine_association_rules(
    searches: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_confidence: Fraction = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules with one or two antecedent items, and report confidence and lift.

    Uses Apriori: only frequent itemsets are extended, one item at a time. Spark's FP-growth cannot
    cap itemsets at three items, and a few long baskets make it enumerate all their subsets.
    """
    weighted_baskets = materialize(
        baskets(searches).groupBy("items").agg(F.sum("total").alias("total")), "baskets"
    )
    basket_count = weighted_baskets.agg(F.sum("total")).first()[0] or 0
    itemsets = _find_frequent_itemsets(
        weighted_baskets, max(MIN_SUPPORT_COUNT, math.ceil(basket_count * min_support))
    )

    rules = (
        itemsets.filter(size("set") > 1)
        .select("set", "together", explode("set").alias("consequent"))
        .withColumn("antecedent", array_except("set", array("consequent")))
        .join(itemsets.toDF("antecedent", "with_antecedent"), "antecedent")
        .join(
            itemsets.toDF("single", "with_consequent"),
            col("single") == array("consequent"),
        )
    )
    support_count = col("together")
    antecedent_count = col("with_antecedent")
    confidence = support_count / antecedent_count
    return rules.filter(
        support_count * min_confidence.denominator
        >= antecedent_count * min_confidence.numerator
    ).select(
        array_join("antecedent", ",").alias("antecedent"),
        "consequent",
        "together",
        confidence.alias("confidence"),
        (confidence * basket_count / col("with_consequent")).alias("lift"),
    )


def _find_frequent_itemsets(weighted_baskets: DataFrame, min_count: int) -> DataFrame:
    """Find the itemsets of one to three items that occur in at least ``min_count`` searches.

    ``set`` holds the sorted items and ``together`` their support count.
    """

    def count_frequent(occurrences: DataFrame) -> DataFrame:
        counts = occurrences.groupBy("set").agg(F.sum("total").alias("together"))
        return materialize(counts.filter(col("together") >= min_count), "frequent-sets")

    def extend_itemsets(occurrences: DataFrame, extensions: DataFrame) -> DataFrame:
        joined = lookup_join(occurrences, extensions, "set")
        exploded = joined.withColumn(
            "item", explode(array_intersect("extensions", "items"))
        )
        return exploded.select(
            array_append("set", col("item")).alias("set"), "items", "total"
        )

    occurrences = weighted_baskets.withColumn("item", explode("items")).withColumn(
        "set", array("item")
    )
    levels = [count_frequent(occurrences)]
    for _ in ("pairs", "triples"):
        occurrences = extend_itemsets(occurrences, _candidate_extensions(levels[-1]))
        levels.append(count_frequent(occurrences))
    return union_all(levels)


def _candidate_extensions(itemsets: DataFrame) -> DataFrame:
    """Return the candidate items for extending each frequent itemset.

    Candidates are the last items of later-sorting itemsets with the same prefix. Their number is
    at most the mean basket size divided by the minimum support, regardless of the basket count.
    """
    prefix = F.slice("set", 1, size("set") - 1).alias("stem")
    last_items = sort_array(collect_list(element_at("set", -1))).alias("siblings")
    return (
        itemsets.groupBy(prefix)
        .agg(last_items)
        .select("stem", "siblings", posexplode("siblings").alias("position", "last"))
        .select(
            array_append("stem", col("last")).alias("set"),
            F.slice("siblings", col("position") + 2, size("siblings")).alias(
                "extensions"
            ),
        )
    )
