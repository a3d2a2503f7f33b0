"""Allocate exact quotas to shards in Spark SQL using a tree of multivariate hypergeometric draws."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tourmart.llm.columns import let, hash_uniform
from tourmart.operators.reshape import computed_once, explode_range

# Maximum number of source pools per tree node. Each node is stored as one row.
_POOLS = 256
# Block size for the range join: a pool position is only compared with sources overlapping its block.
_SLOTS_PER_BLOCK = 64
_SWAP_ROUNDS = 64
# Number of tree levels between repartitions of the nodes.
_LEVELS_PER_STAGE = 6
# By Hoeffding's bound, a draw deviates from its mean by more than this multiple of the square root
# of its maximum value with probability below 1e-17.
_TAIL_CUTOFF = 4.5


def allocate_quotas(quotas_df: DataFrame, shard_size: int, seed: int) -> DataFrame:
    """Assign each source's slots, numbered 0 to ``quota - 1``, to shards of nearly equal size.

    ``quotas_df`` has ``source_number`` and a positive ``quota``. The result has ``source_number``,
    ``slot`` and ``shard``. No shard gets more than ``shard_size`` slots, and the per-source counts
    have the same distribution as under a random permutation of all slots.

    To support any number of sources, they are assigned round-robin to a fixed number of pools; with
    few sources, each gets its own pool. The tree gives every shard a contiguous range of each
    pool's positions, and a permutation maps those positions to source slots.
    """
    pooled_df = quotas_df.withColumn("pool", col("source_number") % _POOLS)
    ranges_df = _split_pools(
        pooled_df.groupBy("pool").agg(F.sum("quota").alias("places")), shard_size, seed
    )
    last = col("first") + col("quota") - 1
    permuted_position = permute_index(
        col("place"), col("places"), xxhash64(lit(seed), "pool")
    )
    assigned_df = (
        ranges_df.withColumn("place", explode(sequence("first", last)))
        .select("pool", "shard", permuted_position.alias("place"))
        .transform(computed_once, "place")
        .withColumn("stretch", _block_index(col("place")))
    )

    cumulative_quota = F.sum("quota").over(
        Window.partitionBy("pool").orderBy("source_number")
    )
    sources_df = pooled_df.withColumn("first", cumulative_quota - col("quota"))
    sources_df = explode_range(
        sources_df, "stretch", _block_index(col("first")), _block_index(last)
    )
    return (
        assigned_df.join(sources_df, ["pool", "stretch"])
        .filter(col("place").between(col("first"), last))
        .select("source_number", (col("place") - col("first")).alias("slot"), "shard")
    )


def permute_index(number: Column, count: Column, key: Column) -> Column:
    """Map ``number`` through a pseudorandom permutation of ``[0, count)`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no sorting.
    """

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = pmod(xxhash64(key, round_number) % count - current, count)
        return when(
            xxhash64(key, round_number, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    rounds = sequence(lit(1), lit(_SWAP_ROUNDS))
    return aggregate(rounds, number.cast("bigint"), swap_or_not)


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, seeded by ``key``.

    Uses single-pass weighted reservoir sampling: each possible outcome is selected with its share
    of the cumulative probability so far.
    """
    mean = try_divide(successes.cast("double") * draws, population)
    max_deviation = _TAIL_CUTOFF * sqrt(least(successes, draws))
    low = greatest(lit(0), draws + successes - population, floor(mean - max_deviation))
    high = least(successes, draws, ceil(mean + max_deviation))

    def update_reservoir(state: Column, number: Column) -> Column:
        k = number.cast("double")
        prev_pmf_ratio = (
            k
            * (population - successes - draws + k)
            / ((successes - k + 1) * (draws - k + 1))
        )
        inverse_prob = 1 + state["odds"] * prev_pmf_ratio
        selected = when(hash_uniform(key, number) * inverse_prob < 1, number).otherwise(
            state["kept"]
        )
        return struct(selected.alias("kept"), inverse_prob.alias("odds"))

    initial_state = struct(low.alias("kept"), lit(1.0).alias("odds"))
    sample = aggregate(sequence(low + 1, high), initial_state, update_reservoir)["kept"]
    return when(low < high, sample).otherwise(low)


def _block_index(place: Column) -> Column:
    return call_function("div", place, lit(_SLOTS_PER_BLOCK))


def _split_pools(pools_df: DataFrame, shard_size: int, seed: int) -> DataFrame:
    """Split each pool into per-``shard`` ranges of ``quota`` positions starting at ``first``."""
    total = pools_df.agg(F.sum("places")).first()[0] or 0
    n_shards = max(1, -(-total // shard_size))
    zero = lit(0).cast("bigint")
    pool_range = struct(
        "pool", "places", zero.alias("first"), col("places").alias("quota")
    )
    nodes_df = pools_df.agg(
        zero.alias("shard"),
        lit(n_shards).cast("bigint").alias("shards"),
        sort_array(collect_list(pool_range)).alias("runs"),
    )
    left_quotas = _left_quotas(seed)
    children = _child_nodes()
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes_df = (
            nodes_df.withColumn("left", left_quotas)
            .select(inline(children))
            .filter("shards > 0")
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(
                pools_df.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    return nodes_df.select("shard", inline("runs"))


def _left_shards() -> Column:
    return expr("shards div 2")


def _left_quotas(seed: int) -> Column:
    """Sample how many positions of each range go to a node's left child, one pool at a time."""

    def sample_pool(state: Column, pool_range: Column) -> Column:
        key = xxhash64(lit(seed), "shard", "shards", pool_range["pool"])
        return let(
            sample_hypergeometric(
                state["population"], pool_range["quota"], state["draws"], key
            ),
            lambda left_quota: struct(
                (state["population"] - pool_range["quota"]).alias("population"),
                (state["draws"] - left_quota).alias("draws"),
                array_append(state["taken"], left_quota).alias("taken"),
            ),
        )

    total = aggregate(
        "runs", lit(0).cast("bigint"), lambda acc, pool_range: acc + pool_range["quota"]
    )
    left_total = call_function(
        "div", total.cast("decimal(19)") * _left_shards(), col("shards")
    )
    empty_array = array().cast("array<bigint>")
    initial_state = struct(
        total.alias("population"), left_total.alias("draws"), empty_array.alias("taken")
    )
    return aggregate("runs", initial_state, sample_pool)["taken"]


def _child_nodes() -> Column:
    def build_child(
        shard: Column, n_shards: Column, split_fn: Callable[[Column, Column], Column]
    ) -> Column:
        ranges = F.filter(
            zip_with("runs", "left", split_fn),
            lambda pool_range: pool_range["quota"] > 0,
        )
        return struct(
            shard.alias("shard"), n_shards.alias("shards"), ranges.alias("runs")
        )

    def take_left(pool_range: Column, left_quota: Column) -> Column:
        return pool_range.withField("quota", left_quota)

    def take_right(pool_range: Column, left_quota: Column) -> Column:
        return pool_range.withField(
            "first", pool_range["first"] + left_quota
        ).withField("quota", pool_range["quota"] - left_quota)

    shard, n_left = col("shard"), _left_shards()
    return array(
        build_child(shard, n_left, take_left),
        build_child(shard + n_left, col("shards") - n_left, take_right),
    )
