"""Set similarity self-join over distinct ``item``-``member`` links.

Low-degree members are self-joined and counted directly. High-degree members, which link to a large
share of all items, are never fully self-joined. Items that share only high-degree members can be
similar only if those make up much of both sets, so only such items are joined on them (prefix
filtering), in tiles. A per-item bitmap of high-degree members gives an upper bound on each pair's
overlap. Pairs whose bound is below the threshold are pruned, and the rest are counted exactly.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_xor,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tourmart.operators.bipartite import BLOCK_SIZE, Adjacency, degrees, in_parallel
from tourmart.operators.joins import lookup_join
from tourmart.operators.ranking import count_desc_order, with_row_number
from tourmart.operators.reshape import explode_range
from tourmart.sources.scratch import materialize

# If high-degree members outnumber the bits, collisions only loosen the upper bound.
_BITMAP_LONGS = 4


def find_similar_pairs(
    links: DataFrame,
    min_jaccard: Fraction,
    min_members: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` whose Jaccard ``overlap`` is at least ``min_jaccard``.

    Items with fewer than ``min_members`` members are excluded.
    """
    sizes = materialize(
        degrees(links, "item").filter(col("degree") >= min_members), "sizes"
    )
    links = materialize(lookup_join(links, sizes, "item", "left_semi"), "links")
    adjacency = Adjacency.of(links, "member", block_size)
    if adjacency.busy.isEmpty():
        pairs = adjacency.shared_counts()
    else:
        pairs = _find_candidate_pairs(adjacency, sizes, min_jaccard)

    shared_count = col("shared")
    size_sum = col("of_a") + col("of_b")
    pairs = pairs.filter(_suffices(shared_count, lit(2 * min_members), min_jaccard))
    return (
        _join_item_values(pairs, sizes, links)
        .filter(_suffices(shared_count, size_sum, min_jaccard))
        .select(
            "a",
            "b",
            "shared",
            (shared_count / (size_sum - shared_count)).alias("overlap"),
        )
    )


def _suffices(shared_count: Column, size_sum: Column, min_jaccard: Fraction) -> Column:
    min_ratio = min_jaccard / (1 + min_jaccard)
    return shared_count * min_ratio.denominator >= size_sum * min_ratio.numerator


def _join_item_values(
    pairs: DataFrame, item_values: DataFrame, links: DataFrame
) -> DataFrame:
    """Join ``item_values`` (one per item) to both items of each pair, as ``of_a`` and ``of_b``."""
    for item_col in "ab":
        lookup = item_values.toDF(item_col, f"of_{item_col}")
        pairs = lookup_join(
            pairs,
            lookup,
            item_col,
            skewed_like=links.withColumnRenamed("item", item_col),
        )
    return pairs


def _find_candidate_pairs(
    adjacency: Adjacency, sizes: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the pairs that pass the bitmap filter, with their exact ``shared`` count."""
    links = adjacency.links
    ranks = with_row_number(adjacency.busy, [], count_desc_order("degree", "member"))
    busy = lookup_join(
        links, ranks.select("member", col("place").alias("rank")), "member"
    )
    busy = materialize(busy.select("item", "rank"), "busy-links")
    profiles = materialize(_build_item_profiles(busy, sizes), "profiles")

    low_degree_links = lookup_join(links, adjacency.busy, "member", "left_anti")
    pair_counts = Adjacency.of(
        low_degree_links, "member", adjacency.block_size
    ).shared_counts()
    pair_counts = _join_item_values(pair_counts, profiles, links)
    pair_counts = pair_counts.filter(
        _may_meet_threshold(col("shared") + _shared_upper_bound(), min_jaccard)
    )
    candidates = (
        pair_counts.select("a", "b", "shared")
        .union(
            _find_tiled_candidates(busy, profiles, min_jaccard, adjacency.block_size)
        )
        .groupBy("a", "b")
        .agg(F.max("shared").alias("shared"))
    )
    return _add_busy_members(materialize(candidates, "candidates"), busy)


def _build_item_profiles(busy: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute each item's ``degree``, high-degree member count (``busy``) and rank XOR bitmap."""
    bit = expr("shiftleft(1L, int(rank % 64))")
    word_index = expr(f"rank div 64 % {_BITMAP_LONGS}")
    words = (
        bit_xor(when(word_index == n, bit)).alias(f"bits_{n}")
        for n in range(_BITMAP_LONGS)
    )
    bitmaps = busy.groupBy("item").agg(count("*").alias("busy"), *words)
    profiles = sizes.join(bitmaps, "item", "left").fillna(0, bitmaps.columns[1:])
    return profiles.select("item", struct(*profiles.columns[1:]).alias("profile"))


def _shared_upper_bound() -> Column:
    """Return an upper bound on the high-degree members shared by profiles ``of_a`` and ``of_b``."""
    a, b = col("of_a"), col("of_b")
    fields = (f"bits_{n}" for n in range(_BITMAP_LONGS))
    return (
        a["busy"] + b["busy"] - sum(bit_count(a[n].bitwiseXOR(b[n])) for n in fields)
    ) / 2


def _may_meet_threshold(upper_bound: Column, min_jaccard: Fraction) -> Column:
    return _suffices(upper_bound, col("of_a.degree") + col("of_b.degree"), min_jaccard)


def _find_tiled_candidates(
    busy: DataFrame, profiles: DataFrame, min_jaccard: Fraction, side: int
) -> DataFrame:
    """Find candidates among the pairs that share only high-degree members.

    ``place`` ranks an item's members by descending degree. At the lowest-degree member two items
    share, either item's ``place`` is an upper bound on their shared count.
    """
    position = col("place")
    set_size = col("profile.degree")
    ranked_links = lookup_join(
        with_row_number(busy, ["item"], [asc("rank")]), profiles, "item"
    )
    probe_prefixes = ranked_links.filter(
        position * min_jaccard.denominator >= set_size * min_jaccard.numerator
    )
    probe_prefixes = materialize(probe_prefixes, "prefixes")
    block_counts = probe_prefixes.groupBy("rank").agg(
        ceil(count("*") / side).alias("blocks")
    )
    probe_prefixes = lookup_join(probe_prefixes, block_counts, "rank")
    index_prefixes = probe_prefixes.filter(
        _suffices(position, 2 * set_size, min_jaccard)
    )
    tile_keys = ["rank", "row", "column"]

    def replicate_to_tiles(
        df: DataFrame, item_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        df = df.withColumn(salt_col, pmod(xxhash64("item"), col("blocks")))
        df = explode_range(df, replica_col, lit(0), col("blocks") - 1)
        df = df.select(*tile_keys, "item", "profile", "place")
        return in_parallel(
            df.toDF(*tile_keys, item_col, f"of_{item_col}", f"place_{item_col}"),
            *tile_keys,
        )

    return (
        replicate_to_tiles(index_prefixes, "a", "row", "column")
        .join(replicate_to_tiles(probe_prefixes, "b", "column", "row"), tile_keys)
        .filter(struct("of_a.degree", col("a").alias("b")) < struct("of_b.degree", "b"))
        .filter(
            _may_meet_threshold(
                least("place_a", "place_b", _shared_upper_bound()), min_jaccard
            )
        )
        .select(least("a", "b"), greatest("a", "b"), lit(0))
    )


def _add_busy_members(candidates: DataFrame, busy: DataFrame) -> DataFrame:
    a_members = lookup_join(candidates.select("a", "b"), busy.toDF("a", "rank"), "a")
    shared_members = a_members.join(busy.toDF("b", "rank"), ["b", "rank"], "left_semi")
    partial_counts = candidates.union(shared_members.select("a", "b", lit(1)))
    return partial_counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
