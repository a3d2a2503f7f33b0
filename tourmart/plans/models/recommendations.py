"""Service recommendations using item-based collaborative filtering on bookings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc,
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc_nulls_last,
    flatten,
    floor,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from tourmart.operators.bipartite import BLOCK_SIZE, Adjacency, degrees, in_parallel
from tourmart.operators.joins import lookup_join
from tourmart.operators.overlaps import find_top_overlaps
from tourmart.operators.ranking import count_desc_order, top_per_group, with_row_number
from tourmart.operators.reshape import explode_range, union_all
from tourmart.operators.sizing import repartition_small_input
from tourmart.plans.insights.audiences import guest_links
from tourmart.schemas import ACTIVE
from tourmart.sources.scratch import materialize

RECOMMENDATIONS = 10
# The k of the nearest-neighbour model, and the minimum support for a neighbour.
NEIGHBOURS = 10
MIN_SHARED_GUESTS = 3
# Shrinkage term added to a service's guest count to discount similarities based on few guests.
PRIOR_GUESTS = 10


def recommend(
    bookings: DataFrame, services: DataFrame, top_n: int = RECOMMENDATIONS
) -> DataFrame:
    """For each tourist with bookings, return the top active services they have not booked.

    A candidate's score is the sum, over the tourist's booked services, of the fraction of guests
    who also booked the candidate. Lists are backfilled with the most popular services, so they are
    short only if there are too few active services. Tourists are never cross joined with the full
    catalogue.
    """
    catalogue = services.groupBy(col("serviceid").alias("_idServicio")).agg(
        bool_or(col("estado") == ACTIVE).alias("is_active")
    )
    edges = guest_links(lookup_join(bookings, catalogue, "_idServicio", "left_semi"))
    audiences = materialize(
        catalogue.toDF("item", "is_active")
        .dropna(subset=["item"])
        .join(degrees(edges, "item"), "item", "left")
        .fillna(0, ["degree"]),
        "audiences",
    )
    neighbours = _find_neighbours(edges, audiences)
    ranking = with_row_number(
        audiences.filter("is_active"), [], count_desc_order("degree", "item")
    )
    ranking = materialize(
        ranking.select("place", "item").toDF("rank", "serviceid"), "popularity"
    )
    hot_keys = Adjacency.of(edges, "member").busy
    short_histories, long_histories = (
        lookup_join(edges, hot_keys, "member", how)
        for how in ("left_anti", "left_semi")
    )
    candidates = [
        _short_history_candidates(short_histories, neighbours, ranking, top_n, edges)
    ]
    if not hot_keys.isEmpty():
        candidates.append(
            _long_history_candidates(long_histories, neighbours, ranking, top_n)
        )
    return union_all(_best(df, top_n) for df in candidates)


def _best(candidates: DataFrame, top_n: int) -> DataFrame:
    scores = (
        candidates.groupBy("member", "serviceid")
        .agg(
            F.sum("score").alias("score"),
            F.min("rank").alias("rank"),
            count("booked").alias("booked"),
        )
        .filter(col("booked") == 0)
    )
    order = [desc_nulls_last("score"), asc_nulls_last("rank"), asc("serviceid")]
    top = top_per_group(scores, ["member"], order, top_n)
    return top.select(col("member").alias("idTurista"), "place", "serviceid")


def _candidate_struct(service: Column, **values: Column) -> Column:
    """Build a candidate with a neighbour ``score``, a popularity ``rank`` or a ``booked`` flag."""
    names = "score", "rank", "booked"
    fields = (values.get(name, lit(None)).cast("bigint").alias(name) for name in names)
    return struct(service.alias("serviceid"), *fields)


def _short_history_candidates(
    edges: DataFrame,
    neighbours: DataFrame,
    ranking: DataFrame,
    top_n: int,
    skewed_like: DataFrame,
) -> DataFrame:
    """Generate candidates from each tourist's collected history, avoiding a further shuffle."""
    lists = neighbours.groupBy("item").agg(
        collect_list(struct("serviceid", "score")).alias("all")
    )
    lists = materialize(
        lists.select("item", "all.serviceid", "all.score"), "neighbour-lists"
    )
    popular = ranking.filter(col("rank") <= BLOCK_SIZE + top_n).agg(
        sort_array(collect_list(struct("rank", "serviceid")))["serviceid"].alias(
            "popular"
        )
    )
    similar = arrays_zip(
        *(flatten(f"history.{n}").alias(n) for n in ("serviceid", "score"))
    )
    fallbacks = F.slice("popular", 1, size("history") + top_n)
    candidates = concat(
        transform(
            similar, lambda x: _candidate_struct(x["serviceid"], score=x["score"])
        ),
        transform(
            fallbacks, lambda service, index: _candidate_struct(service, rank=index + 1)
        ),
        transform(
            "history.item", lambda service: _candidate_struct(service, booked=lit(1))
        ),
    )
    return (
        lookup_join(edges, lists, "item", "left", skewed_like)
        .withColumns({name: coalesce(name, array()) for name in ("serviceid", "score")})
        .transform(in_parallel, "member")
        .groupBy("member")
        .agg(collect_list(struct("item", "serviceid", "score")).alias("history"))
        .crossJoin(broadcast(popular))
        .select("member", inline(candidates))
    )


def _long_history_candidates(
    edges: DataFrame, neighbours: DataFrame, ranking: DataFrame, top_n: int
) -> DataFrame:
    """Generate candidates without collecting arrays, so one tourist's rows can span many tasks."""
    booked = edges.select(
        "member", col("item").alias("serviceid"), lit(1).alias("booked")
    )
    similar = lookup_join(repartition_small_input(edges), neighbours, "item").drop(
        "item"
    )
    return union_all([similar, _popular_candidates(edges, ranking, top_n), booked])


def _find_neighbours(edges: DataFrame, audiences: DataFrame) -> DataFrame:
    active = audiences.filter("is_active").select(col("item").alias("b"))
    # Use integer millionths because floating-point sums depend on the order of addition.
    similarity = floor(1e6 * col("shared") / (col("degree") + PRIOR_GUESTS))
    overlaps = find_top_overlaps(
        edges, MIN_SHARED_GUESTS, NEIGHBOURS
    ).withColumnRenamed("a", "item")
    return materialize(
        lookup_join(
            overlaps, active, "b", "left_semi", edges.withColumnRenamed("item", "b")
        )
        .join(audiences, "item")
        .select("item", col("b").alias("serviceid"), similarity.alias("score")),
        "neighbours",
    )


def _popular_candidates(edges: DataFrame, ranking: DataFrame, top_n: int) -> DataFrame:
    """Return enough popular services per tourist to fill a list after excluding booked ones."""
    ranks = explode_range(
        degrees(edges, "member"), "rank", lit(1), col("degree") + top_n
    )
    return lookup_join(ranks.drop("degree"), ranking, "rank")
