"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_micros,
)

from tourmart.operators.joins import lookup_join
from tourmart.operators.reshape import union_all
from tourmart.plans.reports.provider import owners

# 2**14 registers give a standard error of 0.8% in at most 8 KiB.
_HLL_LOG_REGISTERS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_LAG_QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}


def estimate_provider_guests(services: DataFrame, bookings: DataFrame) -> DataFrame:
    """Estimate distinct ``guests`` per provider, plus an overall row with a null provider id."""
    service_sketches = (
        bookings.dropna(subset=["_idServicio", "_idTurista"])
        .groupBy("_idServicio")
        .agg(hll_sketch_agg("_idTurista", _HLL_LOG_REGISTERS).alias("sketch"))
    )
    merged_sketch = hll_union_agg("sketch", allowDifferentLgConfigK=True).alias(
        "sketch"
    )
    joined = lookup_join(owners(services), service_sketches, "_idServicio")
    provider_sketches = joined.groupBy("idProveedor").agg(merged_sketch)
    sketches = union_all([provider_sketches, provider_sketches.agg(merged_sketch)])
    return sketches.select("idProveedor", hll_sketch_estimate("sketch").alias("guests"))


def find_frequent_interests(
    searches: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Count the interest strings that make up at least ``1 / inverse_support`` of searches.

    A fixed-size Misra-Gries summary selects the candidates, and a second pass counts only those.
    The other strings are never shuffled, regardless of their cardinality.
    """
    interests = searches.select("intereses").dropna()
    candidates = interests.freqItems(["intereses"], 0.5 / inverse_support).first()[0]
    return (
        interests.filter(col("intereses").isin(candidates))
        .groupBy("intereses")
        .agg(count("*").alias("estimate"))
        .filter(col("estimate") * inverse_support >= interests.count())
    )


def estimate_delivery_lag(messages: DataFrame) -> DataFrame:
    """Estimate quantiles of the send-to-receive lag per queue, in microseconds."""
    lag = unix_micros("received_at") - unix_micros("sent_at")
    quantiles = percentile_approx(
        lag, list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        messages.filter(col("sent_at").isNotNull())
        .groupBy("queue")
        .agg(
            count("*").alias("measured"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_LAG_QUANTILES)
            ),
        )
    )
