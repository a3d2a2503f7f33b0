"""Bipartite graph operators on distinct ``item``-``member`` edges, such as service to guest.

Adjacency lists are split into blocks of bounded size to handle skew, so even a node with a third
of all edges is spread across many rows and tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tourmart.operators import walk_blocks
from tourmart.operators.joins import lookup_join
from tourmart.operators.ranking import count_desc_order
from tourmart.operators.reshape import explode_range
from tourmart.operators.sizing import has_small_input, shuffle_partitions
from tourmart.sources.scratch import materialize

BLOCK_SIZE = 512
WALK_BLOCK_LINKS = 2_000_000

_OPPOSITE_SIDE = {"item": "member", "member": "item"}
_MESSAGE_SCHEMA = "block bigint, peer bigint, amounts array<double>"
# Materialize the random walk at this interval to truncate the query plan.
_STEPS_PER_PLAN = 5

# Pickle walk_blocks by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(walk_blocks)


def degrees(edges: DataFrame, side: str) -> DataFrame:
    """Return the ``degree`` (edge count) of each node on the given side."""
    return edges.groupBy(side).agg(count("*").alias("degree"))


@dataclass(frozen=True)
class Adjacency:
    """Adjacency lists for one ``side``. ``busy`` holds nodes with degree above ``block_size``."""

    links: DataFrame
    side: str
    block_size: int
    busy: DataFrame

    @classmethod
    def of(
        cls, edges: DataFrame, side: str, block_size: int = BLOCK_SIZE
    ) -> "Adjacency":
        high_degree_nodes = degrees(edges, side).filter(col("degree") > block_size)
        return cls(edges, side, block_size, materialize(high_degree_nodes, "busy"))

    def busiest(self, limit: int) -> list:
        """Return up to ``limit`` nodes from ``busy``, highest degree first."""
        ranked = self.busy.orderBy(*count_desc_order("degree", self.side))
        return [row[self.side] for row in ranked.take(limit)]

    def block_count(self) -> Column:
        """Return a node's block count. ``degree`` may be null for nodes that fit in one block."""
        return coalesce(ceil(col("degree") / self.block_size), lit(1))

    def blocks(self) -> DataFrame:
        """Return the sorted ``neighbours`` for each node and ``block``."""
        neighbour = _OPPOSITE_SIDE[self.side]
        return (
            lookup_join(self.links, self.busy, self.side, "left")
            .withColumn("block", pmod(xxhash64(neighbour), self.block_count()))
            .transform(in_parallel, self.side, "block")
            .groupBy(self.side, "block", "degree")
            .agg(sort_array(collect_list(neighbour)).alias("neighbours"))
        )

    def shared_counts(self) -> DataFrame:
        """Return the co-occurrence count, ``shared``, for each pair of neighbours ``a`` < ``b``.

        The unit of work is one block, or one pair of blocks of a high-degree node.
        """
        if self.busy.isEmpty():
            pairs = _pairs_within_blocks(self.blocks())
        else:
            blocks = materialize(self.blocks(), "blocks")
            pairs = _pairs_within_blocks(blocks).unionByName(self._pairs_across(blocks))
        return pairs.groupBy("a", "b").agg(count("*").alias("shared"))

    def _pairs_across(self, blocks: DataFrame) -> DataFrame:
        right = blocks.select(self.side, "block", "neighbours").toDF(
            self.side, "later", "others"
        )
        return (
            explode_range(blocks, "later", col("block") + 1, self.block_count() - 1)
            .transform(in_parallel, self.side, "later")
            .join(right, [self.side, "later"])
            .select(explode("neighbours").alias("one"), "others")
            .select("one", explode("others").alias("other"))
            .select(
                least("one", "other").alias("a"), greatest("one", "other").alias("b")
            )
        )


def compute_random_walk_scores(
    edges: DataFrame, steps: int, damping: float, block_size: int = WALK_BLOCK_LINKS
) -> DataFrame:
    """Return each item's ``degree`` and ``score`` after a damped item-member-item random walk.

    Items and members are hash-partitioned into cached blocks of about ``block_size`` edges. A
    member's edges are co-located in one block, so its outgoing scores are computed without a
    shuffle. Each step sends one value in each direction per item and member block, regardless of
    how many edges connect them.
    """
    spark = edges.sparkSession
    num_blocks = max(
        edges.count() // block_size + 1, spark.sparkContext.defaultParallelism
    )
    num_partitions = min(num_blocks, shuffle_partitions(spark))

    def assign_blocks(side: str) -> DataFrame:
        keys = {"block": side, "peer": _OPPOSITE_SIDE[side]}
        return edges.withColumns(
            {n: pmod(xxhash64(k), num_blocks) for n, k in keys.items()}
        )

    def cache_blocks(df: DataFrame, build: Callable, **element_types: str) -> DataFrame:
        schema = ", ".join(
            ["block bigint", *(f"{n} array<{t}>" for n, t in element_types.items())]
        )
        blocks = (
            df.repartition(num_partitions, "block")
            .groupBy("block")
            .applyInArrow(build, schema)
        )
        # Materialize first to keep the blocks' lineage out of each step's query plan.
        blocks = materialize(blocks, "blocks").repartition(num_partitions, "block")
        blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
        return blocks

    def join_messages(messages: DataFrame, receivers: DataFrame) -> DataFrame:
        inbox = sort_array(collect_list(struct("peer", "amounts"))).alias("inbox")
        inboxes = (
            messages.repartition(num_partitions, "block").groupBy("block").agg(inbox)
        )
        return receivers.join(inboxes.hint("merge"), "block")

    def map_blocks(
        df: DataFrame, func: Callable, schema: str = _MESSAGE_SCHEMA
    ) -> DataFrame:
        return df.mapInArrow(partial(walk_blocks.each_block, func), schema)

    item_type = edges.schema["item"].dataType.simpleString()
    counts = assign_blocks("item").groupBy("block", "peer", "item").count()
    routing_types = {"numbers": "int", "peers": "bigint", "sizes": "bigint"}
    items = cache_blocks(
        counts,
        walk_blocks.item_block,
        items=item_type,
        degrees="bigint",
        **routing_types,
    )
    members = cache_blocks(
        assign_blocks("member"), walk_blocks.member_block, places="int", members="int"
    )
    try:
        uniform_score = 1.0 / (items.agg(F.sum(size("items"))).first()[0] or 1)
        item_state = items
        for step in range(1, steps + 1):
            outgoing = map_blocks(
                item_state, partial(walk_blocks.to_members, uniform_score, damping)
            )
            incoming = map_blocks(
                join_messages(outgoing, members), walk_blocks.to_items
            )
            if step % _STEPS_PER_PLAN == 0 and step < steps:
                incoming = materialize(incoming, "messages")
            item_state = join_messages(incoming, items)
        score_block = partial(walk_blocks.results, uniform_score, damping)
        scores = map_blocks(
            item_state, score_block, f"item {item_type}, degree bigint, score double"
        )
        return materialize(scores, "scores")
    finally:
        items.unpersist()
        members.unpersist()


def in_parallel(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a row fan-out, for which Spark would otherwise plan too few tasks."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return rows.repartition(
        cores if has_small_input(rows) else shuffle_partitions(spark), *keys
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    later_neighbours = F.slice("neighbours", col("position") + 2, size("neighbours"))
    exploded = blocks.select(
        "neighbours", posexplode("neighbours").alias("position", "a")
    )
    return exploded.select("a", explode(later_neighbours).alias("b"))
