"""Compare services by their guests: the distinct tourists with a booking of any status."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tourmart.operators.bipartite import compute_random_walk_scores
from tourmart.operators.overlaps import find_top_overlaps
from tourmart.operators.similar_sets import find_similar_pairs
from tourmart.sources.scratch import materialize

MIN_OVERLAP = Fraction(3, 10)


def guest_links(bookings: DataFrame) -> DataFrame:
    """Materialize the distinct service (``item``) to guest (``member``) edges for reuse."""
    edges = bookings.select(
        col("_idServicio").alias("item"), col("_idTurista").alias("member")
    )
    return materialize(edges.dropna().distinct(), "guest-links")


def find_co_booked_services(
    bookings: DataFrame, top_n: int = 5, min_shared: int = 3
) -> DataFrame:
    """For each service, return the ``top_n`` other services by number of shared guests."""
    return (
        find_top_overlaps(guest_links(bookings), min_shared, top_n)
        .select("a", "place", "b", "shared")
        .toDF("serviceid", "place", "other_serviceid", "shared_guests")
    )


def find_similar_audiences(
    bookings: DataFrame, min_similarity: Fraction = MIN_OVERLAP, min_guests: int = 5
) -> DataFrame:
    """Find all service pairs whose guest sets have a Jaccard similarity >= ``min_similarity``.

    The search is exact. The similarity is returned as ``overlap``.
    """
    pairs = find_similar_pairs(guest_links(bookings), min_similarity, min_guests)
    return pairs.toDF("service_a", "service_b", "shared_guests", "overlap")


def compute_service_centrality(
    bookings: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score services by random-walk centrality in the tourist-service graph. Scores sum to 1."""
    return compute_random_walk_scores(guest_links(bookings), iterations, damping).toDF(
        "serviceid", "guests", "score"
    )
