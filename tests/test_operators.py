"""Test the skew-safe operators against plain reference implementations on skewed data."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    floor,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tests.support import assert_same_rows, make_df, settings
from tourmart.operators import overlaps, similar_sets
from tourmart.operators.bipartite import Adjacency, compute_random_walk_scores
from tourmart.operators.components import connected_components
from tourmart.operators.joins import lookup_join
from tourmart.operators.ranking import with_row_number
from tourmart.operators.reshape import explode_range
from tourmart.operators.timeline import (
    END,
    START,
    Timeline,
    after,
    before,
    onward,
    up_to,
)
from tourmart.operators.typos import find_one_edit_pairs


@pytest.fixture
def skewed(spark):
    """Return 600 rows in eight partitions: a third have key 7 and a sixth have a null key."""
    seq = col("id")
    key = when(seq % 3 == 0, 7).when(seq % 6 != 1, seq % 151)
    return spark.range(0, 600, 1, 8).select(seq.alias("seq"), key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_rows = [
        (7, "a"),
        (7, "b"),
        (None, "c"),
        *((key, "d") for key in range(10, 90)),
    ]
    lookup = make_df(spark, "key bigint, name string", lookup_rows)
    assert_same_rows(
        lookup_join(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_salted_join_preserves_columns_with_internal_names(spark, skewed, as_if_large):
    df = skewed.withColumns({"_salt": lit("a"), "_hot_key": lit("b")})
    lookup = make_df(spark, "key bigint, _salts string", [(7, "c"), (8, "d")])
    assert_same_rows(lookup_join(df, lookup, "key"), df.join(lookup, "key"))


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, as_if_large
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined = lookup_join(skewed, skewed.groupBy("key").count(), "key", "left")
        key_partitions = joined.select("key", spark_partition_id()).distinct().collect()
    partitions_per_key = Counter(row.key for row in key_partitions)
    assert partitions_per_key[7] > 2 and partitions_per_key[None] > 2


def test_sliced_scan_matches_single_window(skewed, as_if_large):
    seq_with_ties = floor(col("seq") / 4) - 70
    df = skewed.dropna().withColumns({"seq": seq_with_ties, "value": F.hash("seq")})
    value = when(col("value") % 5 != 0, col("value"))
    cases = product((up_to, before, onward, after), (F.max, F.min, F.sum))
    aggs = {
        f"total_{n}": frame(aggregate, value)
        for n, (frame, aggregate) in enumerate(cases)
    }
    sliced = Timeline.of(df)
    assert len(sliced.cuts) > 20
    expected = Timeline(None).scan(df, ["key"], aggs)
    assert_same_rows(sliced.scan(df, ["key"], aggs).select(expected.columns), expected)


def test_slices_stay_balanced_with_skewed_sequence_numbers(spark, as_if_large):
    seq = when(col("id") < 3000, col("id")).otherwise(col("id") * 10**9)
    events = spark.range(10_000).select(seq.alias("seq"))
    slice_sizes = events.groupBy(Timeline.of(events).slice_of(col("seq"))).count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 200


@pytest.mark.parametrize(
    "timeline", [Timeline(None), Timeline([2, 4, 6, 8]), Timeline([0, 9], 4)]
)
def test_as_of_lookups(spark, timeline):
    events = make_df(spark, "key int, seq bigint", [(1, 3), (1, 8), (2, 5)])
    expected = [
        (1, START, None, 3),
        (1, 3, 3, 8),
        *[(1, 7, 3, 8)] * 2,
        (1, END, 8, None),
        (None, 5, None, None),
        (9, 5, None, None),
    ]
    probes = make_df(spark, "key int, at bigint", expected)
    aggs = {"last": up_to(F.max, "seq"), "next": after(F.min, "seq")}
    assert_same_rows(timeline.as_of(probes, events, ["key"], aggs, "at"), expected)


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "global"])
def test_range_partitioned_row_numbers_match_window(spark, skewed, as_if_large, keys):
    df = skewed.dropna()
    order = [desc(col("seq") % 10), asc("seq")]
    expected = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_same_rows(with_row_number(df, keys, order), expected)


def test_explode_range_handles_long_and_empty_ranges(spark):
    bounds = make_df(spark, "low bigint, high bigint", [(1, 10_000), (5, 4), (1, None)])
    numbers = explode_range(bounds, "n", col("low"), col("high")).select("n")
    assert_same_rows(numbers, [(n,) for n in range(1, 10_001)])


def test_connected_components_of_long_chain_and_large_star(spark, either_size):
    chain = random.Random(1).sample(range(-50, 250), 300)
    star = [(999, leaf) for leaf in range(500, 700)]
    edges = [*zip(chain, chain[1:]), *star, *star, (2000, 2000), (None, 3000)]
    expected = [(n, -50) for n in range(-49, 250)] + [
        (n, 500) for n in [*range(501, 700), 999]
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_finds_all_pairs_at_edit_distance_one(spark):
    def is_one_edit_apart(a, b):
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:pos] + long[pos + 1 :] == short for pos in range(len(long)))

    texts = [
        "".join(word) for length in range(5) for word in product("aé🌋", repeat=length)
    ]
    texts += ["x" * 3000, "y" + "x" * 3000, "x" * 2999 + "y", "x" * 2998]
    random_text = "".join(random.Random(3).choices("abcé🌋", k=513))
    for pos, replacement in product((0, 254, 255, 256, 257, 511, 512), ("", "z")):
        texts.append(random_text[:pos] + replacement + random_text[pos + 1 :])
    texts = list({*texts, random_text})
    expected = [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]
    rows = [(text,) for text in [*texts, *texts, None]]
    assert_same_rows(find_one_edit_pairs(make_df(spark, "text string", rows)), expected)


@pytest.fixture
def links(spark):
    """Return skewed edges: four members link to most items, and one item to most members."""
    rng = random.Random(2)
    pairs = [
        (item, member)
        for item, member in product(range(40), range(60))
        if rng.random() < (0.8 if member < 4 or item == 0 else 0.08)
    ]
    return make_df(spark, "item bigint, member bigint", pairs)


def reference_overlaps(links):
    sized = links.withColumn("size", count("*").over(Window.partitionBy("item")))
    pairs = sized.toDF("a", "member", "size_a").join(
        sized.toDF("b", "member", "size_b"), "member"
    )
    return pairs.groupBy("a", "b", "size_a", "size_b").agg(count("*").alias("shared"))


@pytest.mark.parametrize("block_size", [5, 1000])
def test_blocked_shared_counts_match_self_join(links, either_size, block_size):
    expected = reference_overlaps(links).filter("a < b").select("a", "b", "shared")
    assert_same_rows(
        Adjacency.of(links, "member", block_size).shared_counts(), expected
    )


@pytest.fixture(
    params=[(20, 63), (3, 63), (5, 3), (5, 2)], ids=["four", "many", "three", "two"]
)
def giant_block_size(request, monkeypatch):
    """Patch MAX_GIANTS and return a block size; each ID is the resulting number of supernodes."""
    block_size, max_supernodes = request.param
    monkeypatch.setattr(overlaps, "MAX_GIANTS", max_supernodes)
    return block_size


def reference_top_partners(links):
    rank = row_number().over(Window.partitionBy("a").orderBy(desc("shared"), "b"))
    pairs = reference_overlaps(links).filter("a != b AND shared >= 3")
    return pairs.select("a", "b", "shared", rank.alias("place")).filter("place <= 4")


def test_top_overlaps_with_supernodes(links, either_size, giant_block_size):
    expected = reference_top_partners(links)
    assert_same_rows(
        overlaps.find_top_overlaps(links, 3, 4, giant_block_size), expected
    )


def reference_similar_pairs(links):
    return (
        reference_overlaps(links)
        .filter(
            "a < b AND least(size_a, size_b) >= 5 AND 13 * shared >= 3 * (size_a + size_b)"
        )
        .selectExpr("a", "b", "shared", "shared / (size_a + size_b - shared)")
    )


@pytest.mark.parametrize("block_size", [3, 20, 1000], ids=["many", "four", "none"])
def test_similar_pairs_with_high_degree_members(links, block_size):
    result = similar_sets.find_similar_pairs(links, Fraction(3, 10), 5, block_size)
    assert_same_rows(result, reference_similar_pairs(links))


@pytest.fixture(scope="module")
def heavy_links(spark):
    """Link 100 members to a random fifth of 400 items each; 20 items have a near-duplicate."""
    rng = random.Random(4)
    pairs = [pair for pair in product(range(380), range(100)) if rng.random() < 0.2]
    pairs += {(item, rng.randrange(100, 900)) for item in range(380) for _ in range(4)}
    pairs += [
        (item + 380, member)
        for item, member in pairs
        if item < 20 and rng.random() < 0.6
    ]
    return make_df(spark, "item bigint, member bigint", pairs)


def test_similarity_search_skips_candidates_from_high_degree_members(
    heavy_links, monkeypatch
):
    original_add = similar_sets._add_busy_members
    candidate_counts = []

    def spy_add(candidates, busy):
        candidate_counts.append(candidates.count())
        return original_add(candidates, busy)

    monkeypatch.setattr(similar_sets, "_add_busy_members", spy_add)
    result = similar_sets.find_similar_pairs(
        heavy_links, Fraction(3, 10), 5, block_size=30
    )
    assert_same_rows(result, reference_similar_pairs(heavy_links))
    assert 15 <= result.count() == candidate_counts[0] < 400


def test_top_overlaps_when_high_degree_members_exceed_supernode_limit(heavy_links):
    assert_same_rows(
        overlaps.find_top_overlaps(heavy_links, 3, 4, 30),
        reference_top_partners(heavy_links),
    )


def test_high_degree_members_over_supernode_limit_generate_few_candidates(
    spark, monkeypatch
):
    rng = random.Random(5)
    pairs = {
        (item, member) for member in range(100) for item in rng.sample(range(8000), 60)
    }
    pairs |= {
        (item, member) for item in range(30) for member in rng.sample(range(120), 12)
    }
    links = make_df(spark, "item bigint, member bigint", pairs)
    original_add = overlaps._add_spared
    candidate_counts = []

    def spy_add(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_add(candidates, *args)

    monkeypatch.setattr(overlaps, "_add_spared", spy_add)
    expected = reference_top_partners(links).collect()
    assert_same_rows(overlaps.find_top_overlaps(links, 3, 4, 30), expected)
    unpruned_pair_count = (100 - overlaps.MAX_GIANTS) * 60 * 59 / 2
    assert len(expected) > 50 and candidate_counts[0] < unpruned_pair_count / 20


def test_shared_counts_cover_all_pairs_when_members_span_blocks(spark):
    links = spark.range(300).selectExpr("id div 3 AS item", "id % 3 AS member")
    pairs = Adjacency.of(links, "member", 10).shared_counts()
    assert_same_rows(pairs, [(a, b, 3) for a, b in combinations(range(100), 2)])


def test_random_walk_scores_are_independent_of_block_size(links):
    blocked, unblocked = (
        compute_random_walk_scores(links, 3, 0.85, block_size)
        for block_size in (4, 1000)
    )
    assert_same_rows(blocked, unblocked)
    assert blocked.agg(F.sum("score")).first()[0] == pytest.approx(1)
