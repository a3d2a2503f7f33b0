"""Compute exact overlap counts between items from distinct ``item``-``member`` links.

Items are paired by a self-join on member, so a member's cost is quadratic in its degree. The
highest-degree members (*hubs*, at most ``MAX_GIANTS``) are therefore excluded from the join and
encoded as a per-item bitmask instead:

- Pairs generated by other members add the number of bits set in both masks to their count.
- Items with the same mask are equivalent with respect to hubs. Hub-only overlaps are computed
  between masks, and expanded to item pairs only where needed for the result.

There may be more high-degree members than mask bits, in which case prefix filtering can be used.
Items that share ``n`` members must share one outside either item's top ``n - 1`` by degree. Links
to those top members are *deferred* (``spared``): they generate no pairs and are counted only for
the candidates generated by other links.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    asc,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    getbit,
    inline,
    lit,
    size,
    struct,
    when,
)

from tourmart.operators.bipartite import BLOCK_SIZE, Adjacency, degrees
from tourmart.operators.joins import lookup_join
from tourmart.operators.ranking import count_desc_order, top_per_group
from tourmart.sources.scratch import materialize

MAX_GIANTS = 63  # Bits in a 64-bit integer, excluding the sign bit.


def find_top_overlaps(
    links: DataFrame, at_least: int, places: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the top ``places`` items ``b`` for each item ``a`` by ``shared`` member count.

    Pairs must share ``at_least`` members. ``place`` holds the rank, with ties broken by lowest ``b``.
    """
    order_by = count_desc_order("shared", "b")
    pairs, masks = _pairs_and_masks(links, at_least, block_size)
    candidates = symmetrize_pairs(pairs)
    if masks is not None:
        mask_groups = masks.select("item", struct("mask").alias("kind"))
        # Keep one extra row, since an item may be among its own mask group's top matches.
        lowest_items = top_per_group(
            mask_groups, ["kind"], [asc("item")], places + 1
        ).drop("place")
        matches = lookup_join(
            _mask_group_pairs(mask_groups, at_least),
            lowest_items.toDF("b", "other"),
            "other",
        )
        top_matches = materialize(
            top_per_group(matches, ["kind"], order_by, places + 1), "best-by-mask"
        )
        hub_pairs = lookup_join(mask_groups.toDF("a", "kind"), top_matches, "kind")
        candidates = _merge_pair_counts(
            candidates, hub_pairs.filter(col("a") != col("b"))
        )
    return top_per_group(candidates, ["a"], order_by, places)


def _pairs_and_masks(
    links: DataFrame, at_least: int, block_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return full overlap counts for pairs that share ``at_least`` members, including a non-hub.

    Also returns the ``mask`` of each item with that many hubs, or None if there are too few hubs.
    """
    adjacency = Adjacency.of(links, "member", block_size)
    hubs = adjacency.busiest(MAX_GIANTS)
    if not hubs:
        return adjacency.shared_counts().filter(col("shared") >= at_least), None

    is_hub = col("member").isin(hubs)
    position = array_position(lit(hubs), col("member")).cast("int")
    bit = element_at(lit([1 << n for n in range(MAX_GIANTS)]), position)
    mask = bit_or(bit).alias("mask")
    masks = materialize(links.filter(is_hub).groupBy("item").agg(mask), "masks")

    join_links, spared = links.filter(~is_hub), None
    if len(hubs) == MAX_GIANTS and _high_degree_members_dominate(
        join_links, block_size
    ):
        spared = materialize(
            _highest_degree_links(adjacency, at_least - 1).filter(~is_hub), "spared"
        )
        join_links = materialize(
            join_links.join(spared, ["item", "member"], "left_anti"), "pairing"
        )

    pairs = _join_item_values(
        Adjacency.of(join_links, "member", block_size).shared_counts(), masks, links
    )
    shared_hub_count = coalesce(bit_count(col("of_a").bitwiseAND(col("of_b"))), lit(0))
    pairs = pairs.select("a", "b", (col("shared") + shared_hub_count).alias("shared"))
    if spared is not None:
        pairs = _add_spared(pairs, spared, links, at_least)
    eligible_masks = (
        masks.filter(bit_count("mask") >= at_least) if len(hubs) >= at_least else None
    )
    return pairs.filter(col("shared") >= at_least), eligible_masks


def _join_item_values(
    pairs: DataFrame, item_values: DataFrame, links: DataFrame
) -> DataFrame:
    """Left join ``item_values`` to both items of each pair, as ``of_a`` and ``of_b``."""
    for item_col in "ab":
        lookup = item_values.toDF(item_col, f"of_{item_col}")
        skew_reference = links.withColumnRenamed("item", item_col)
        pairs = lookup_join(pairs, lookup, item_col, "left", skewed_like=skew_reference)
    return pairs


def _high_degree_members_dominate(links: DataFrame, block_size: int) -> bool:
    """Check if high-degree members generate most pairs. Deferring links only pays off if so."""
    degree = col("degree").cast("double")
    pair_count_diff = F.sum(
        when(degree > block_size, 1).otherwise(-1) * degree * (degree - 1)
    )
    return (degrees(links, "member").agg(pair_count_diff).first()[0] or 0) > 0


def _highest_degree_links(adjacency: Adjacency, links_per_item: int) -> DataFrame:
    high_degree_links = lookup_join(adjacency.links, adjacency.busy, "member")
    order_by = count_desc_order("degree", "member")
    return top_per_group(high_degree_links, ["item"], order_by, links_per_item).select(
        "item", "member"
    )


def _add_spared(
    pairs: DataFrame, spared: DataFrame, links: DataFrame, at_least: int
) -> DataFrame:
    """Add shared members deferred by either item, pruning pairs that cannot reach ``at_least``."""
    member_lists = materialize(
        spared.groupBy("item").agg(collect_list("member")), "spared-members"
    )
    deferred_members = array_union(
        *(coalesce(f"of_{item_col}", array()) for item_col in "ab")
    )
    pairs = _join_item_values(pairs, member_lists, links).select(
        "a", "b", "shared", deferred_members.alias("spared")
    )
    pairs = materialize(
        pairs.filter(col("shared") + size("spared") >= at_least), "candidates"
    )
    shared_members = pairs.select("a", "b", explode("spared").alias("member"))
    for item_col in "ab":
        item_links = links.withColumnRenamed("item", item_col)
        shared_members = lookup_join(
            shared_members, item_links, [item_col, "member"], "left_semi"
        )
    partial_counts = pairs.drop("spared").union(shared_members.select("a", "b", lit(1)))
    return partial_counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _mask_group_pairs(mask_groups: DataFrame, at_least: int) -> DataFrame:
    """Pair each mask struct ``kind`` with itself and every ``other`` sharing ``at_least`` hubs.

    Qualifying masks must share a hub outside either mask's top ``at_least - 1`` by degree, so
    those top hubs are counted but not used to generate pairs.
    """
    distinct_masks = mask_groups.select("kind").distinct()
    mask = col("kind.mask")
    set_bits = F.filter(
        lit(list(range(MAX_GIANTS))), lambda bit: getbit(mask, bit) == 1
    )
    prefix_bit = explode(F.slice(set_bits, at_least, MAX_GIANTS))
    links = materialize(
        distinct_masks.select("kind", prefix_bit).toDF("item", "member"), "kinds"
    )
    shared_count = bit_count(col("a.mask").bitwiseAND(col("b.mask"))).cast("bigint")
    pairs = (
        Adjacency.of(links, "member").shared_counts().withColumn("shared", shared_count)
    )
    pairs = pairs.filter(col("shared") >= at_least)
    self_pairs = distinct_masks.select("kind", "kind", bit_count(mask))
    all_pairs = (
        symmetrize_pairs(pairs).union(self_pairs).toDF("kind", "other", "shared")
    )
    return materialize(all_pairs, "kind-pairs")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair as both ``(a, b)`` and ``(b, a)``, keeping its ``shared`` count."""
    directions = (struct(col(a).alias("a"), col(b).alias("b")) for a, b in ("ab", "ba"))
    return pairs.select(inline(array(*directions)), "shared")


def _merge_pair_counts(pairs: DataFrame, hub_pairs: DataFrame) -> DataFrame:
    """Union and deduplicate pairs. For duplicates, the max is the full count from ``pairs``."""
    combined = pairs.unionByName(hub_pairs.select(*pairs.columns))
    return combined.groupBy("a", "b").agg(F.max("shared").alias("shared"))
