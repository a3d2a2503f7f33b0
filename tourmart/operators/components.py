"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Long paths shrink by a constant factor per iteration. The neighbours of a high-degree node are only
aggregated and joined, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tourmart.operators.joins import lookup_join
from tourmart.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    edges = materialize(_orient_edges(edge_list), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges), "edges")
        edges = materialize(_small_star(edges), "edges")
    return edges.toDF("node", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.dropna().select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    return oriented.filter(col("high") != col("low")).distinct()


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(
        edges, _min_neighbours(edges, "low"), "low", "left", broadcast=False
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), "high", broadcast=False)
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("inner")
    )
    return nodes.filter("inner").isEmpty()
