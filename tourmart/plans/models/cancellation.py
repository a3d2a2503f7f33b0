"""Predict a booking's cancellation probability from its service, provider and tourist.

Service and tourist cardinality is too high for one-hot encoding. Each value is instead target
encoded as its *lift*, the log-odds of its cancellation rate minus that of the overall rate, and a
logistic regression is fitted on the encoded features. Lifts are computed out of fold to avoid
target leakage, so they are as noisy in training as they are for new bookings.

Every feature is determined by a booking's service or tourist. Features are therefore aggregated
and looked up per service and per tourist, and the bookings carry only those two join keys.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    lit,
    log,
    xxhash64,
)

from tourmart.functions.text import normalized
from tourmart.operators.joins import lookup_join
from tourmart.operators.reshape import union_all
from tourmart.plans.insights.bookings import is_cancelled
from tourmart.plans.models.holdout import FOLDS, fold
from tourmart.schemas import PROFILE_COLUMNS
from tourmart.sources.scratch import materialize

FEATURES = ("_idServicio", "idProveedor", "_idTurista", *PROFILE_COLUMNS)

# Each value's rate is smoothed with a prior of this many bookings at the overall rate.
PRIOR_BOOKINGS = 20
# Bin width for lifts. Examples with the same label and bins are merged before fitting.
LIFT_RESOLUTION = 0.25

_ZERO_LIFTS = [0.0] * FOLDS


class CancellationModel(NamedTuple):
    """``lifts`` has a row per feature and value; ``weights`` is one row, with an ``intercept``."""

    lifts: DataFrame
    weights: DataFrame


def examples(bookings: DataFrame) -> DataFrame:
    """Return the ``label``, service and tourist for each booking id with a non-null status."""
    return (
        bookings.dropna(subset=["id", "estado"])
        .groupBy("id")
        .agg(
            F.max(is_cancelled()).cast("int").alias("label"),
            *(F.min(name).alias(name) for name in ("_idServicio", "_idTurista")),
        )
    )


def build_feature_tables(
    services: DataFrame, tourists: DataFrame
) -> dict[str, DataFrame]:
    """Build the service and tourist feature tables, keyed by their join column in the examples."""
    owners = services.groupBy(col("serviceid").alias("_idServicio")).agg(
        F.min("idProveedor").alias("idProveedor")
    )
    profiles = tourists.groupBy(col("idTurista").alias("_idTurista")).agg(
        *(F.max(normalized(name)).alias(name) for name in PROFILE_COLUMNS)
    )
    tables = {"_idServicio": owners, "_idTurista": profiles}
    return {
        key: materialize(df.dropna(subset=[key]), "traits")
        for key, df in tables.items()
    }


def train(
    train_df: DataFrame, feature_tables: Mapping[str, DataFrame]
) -> CancellationModel:
    """Fit the target encoding and logistic regression on labelled examples."""
    count, cancelled = train_df.agg(F.count("*"), count_if(col("label") == 1)).first()
    overall_rate = (cancelled + 0.5) / (count + 1)
    lifts = materialize(_compute_lifts(train_df, feature_tables, overall_rate), "lifts")

    intercept = _log_odds(overall_rate)
    coefficients = [0.0] * len(FEATURES)
    if 0 < cancelled < count:
        regression = LogisticRegression(
            weightCol="count", regParam=1e-4, maxIter=25, tol=1e-4
        )
        points = _to_weighted_points(_with_lifts(train_df, feature_tables, lifts))
        fitted = regression.fit(materialize(points, "points"))
        intercept = fitted.intercept
        coefficients = fitted.coefficients.toArray().tolist()
    weights = {"intercept": intercept} | dict(zip(FEATURES, coefficients))
    row = train_df.sparkSession.range(1, numPartitions=1)
    return CancellationModel(
        lifts, row.select(*(lit(w).alias(n) for n, w in weights.items()))
    )


def score(
    model: CancellationModel, df: DataFrame, feature_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace each example's service and tourist ids with its cancellation ``probability``."""
    weights = model.weights.first()
    log_odds = sum(
        (weights[name] * col(name) for name in FEATURES), lit(weights.intercept)
    )
    probability = 1 / (1 + exp(-log_odds))
    encoded = _with_lifts(df, feature_tables, model.lifts)
    return encoded.withColumn("probability", probability).drop(*FEATURES)


def _log_odds(rate: float) -> float:
    return math.log(rate / (1 - rate))


def _to_weighted_points(encoded: DataFrame) -> DataFrame:
    """Bin examples with similar lifts into weighted points to keep training iterations cheap."""
    bins = (floor(col(name) / LIFT_RESOLUTION) for name in FEATURES)
    centroid = array_to_vector(array(*map(avg, FEATURES))).alias("features")
    points = encoded.groupBy("label", *bins).agg(centroid, F.count("*").alias("count"))
    return points.select("label", "features", "count")


def _compute_lifts(
    train_df: DataFrame, feature_tables: Mapping[str, DataFrame], overall_rate: float
) -> DataFrame:
    """Compute an array of out-of-fold lifts, one per fold, for each feature and hashed value."""
    count_cols = {
        (n, label): f"fold_{n}_label_{label}" for n in range(FOLDS) for label in (0, 1)
    }

    def count_labels(key: str) -> DataFrame:
        counts = (
            count_if((fold() == n) & (col("label") == label)).alias(name)
            for (n, label), name in count_cols.items()
        )
        per_id = (
            train_df.groupBy(key).agg(*counts).join(feature_tables[key], key, "left")
        )
        features = feature_tables[key].columns
        return _hash_features(per_id).unpivot(
            list(count_cols.values()), features, "feature", "value"
        )

    def out_of_fold_lift(excluded_fold: int) -> Column:
        folds = [n for n in range(FOLDS) if n != excluded_fold]
        positives = (
            sum(F.sum(count_cols[n, 1]) for n in folds) + PRIOR_BOOKINGS * overall_rate
        )
        negatives = sum(F.sum(count_cols[n, 0]) for n in folds) + PRIOR_BOOKINGS * (
            1 - overall_rate
        )
        return log(positives / negatives) - _log_odds(overall_rate)

    return (
        union_all(map(count_labels, feature_tables))
        .groupBy("feature", "value")
        .agg(array(*map(out_of_fold_lift, range(FOLDS))).alias("by_fold"))
    )


def _with_lifts(
    df: DataFrame, feature_tables: Mapping[str, DataFrame], lifts: DataFrame
) -> DataFrame:
    """Set a column per feature to its lift, using 0 for values not seen in training."""
    # An id missing from its feature table is treated as having null for each looked-up feature.
    null_lifts = dict(
        lifts.filter(col("value") == xxhash64(lit(None))).drop("value").collect()
    )

    def get_lift(name: str, key: str) -> Column:
        fallback = (
            null_lifts[name] if name != key and name in null_lifts else _ZERO_LIFTS
        )
        return coalesce(f"{name}_by_fold", lit(fallback))[col("fold")]

    result = df.withColumn("fold", fold())
    for key, table in feature_tables.items():
        result = result.withColumn(key, xxhash64(key))
        result = lookup_join(
            result, _lifts_per_id(table, key, lifts), key, "left", _hash_features(df)
        )
        result = result.withColumns(
            {name: get_lift(name, key) for name in table.columns}
        )
        result = result.drop(*(f"{name}_by_fold" for name in table.columns))
    return result.drop("fold")


def _lifts_per_id(feature_table: DataFrame, key: str, lifts: DataFrame) -> DataFrame:
    """Return the id and feature lifts for each hashed id in the feature table or training data."""

    def get_feature_lifts(name: str) -> DataFrame:
        feature_lifts = lifts.filter(col("feature") == name)
        return feature_lifts.select("value", "by_fold").toDF(name, f"{name}_by_fold")

    hashed = result = _hash_features(feature_table)
    for name in feature_table.drop(key).columns:
        # Materialize each feature's lifts separately so the size estimate allows a broadcast join.
        result = lookup_join(
            result,
            materialize(get_feature_lifts(name), "trait-lifts"),
            name,
            "left",
            hashed,
        )
        by_fold = f"{name}_by_fold"
        result = result.withColumn(by_fold, coalesce(by_fold, lit(_ZERO_LIFTS))).drop(
            name
        )
    return result.join(get_feature_lifts(key), key, "full")


def _hash_features(df: DataFrame) -> DataFrame:
    """Hash the feature columns to a common type in which null becomes an ordinary value."""
    return df.withColumns(
        {name: xxhash64(name) for name in FEATURES if name in df.columns}
    )
