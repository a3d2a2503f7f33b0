"""Segment searches by running k-means on their sets of interest items."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tourmart.plans.insights.interests import baskets
from tourmart.session import map_concurrently
from tourmart.sources.scratch import materialize

NUM_SEGMENTS = 8
# k-means only finds a local optimum, so fit with several seeds and keep the lowest-cost model.
NUM_INITS = 4
# Items are free text, so use feature hashing rather than a vocabulary. No item is dropped,
# regardless of cardinality, but rare items may collide.
NUM_FEATURES = 1 << 15


def encode(df: DataFrame) -> DataFrame:
    """Replace each row's ``items`` with ``features``, a sparse binary vector of hashed items."""
    encoder = HashingTF(
        inputCol="items", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return encoder.transform(df).drop("items")


def segment(searches: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return the ``total`` and ``segment`` of each distinct ``intereses`` that has items.

    Each string is one data point, weighted by its search count.
    """
    points = materialize(encode(baskets(searches)), "points")
    if points.isEmpty():
        return points.select("intereses", "total", lit(0).alias("segment"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, weightCol="total", predictionCol="segment", seed=seed
        ).fit(points)

    models = map_concurrently(searches.sparkSession, fit, range(NUM_INITS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select("intereses", "total", "segment")
