"""Tests that evaluate the models on held-out bookings."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.ml.stat import Summarizer
from pyspark.sql.functions import col

from tests import awkward
from tests.support import (
    assert_same_rows,
    make_df,
    load,
    rows_of,
    run_sql,
    write_tables,
)
from tourmart.plans.models import jobs
from tourmart.plans.models.recommendations import recommend
from tourmart.plans.models.segments import encode

LABELS_SQL = """
    SELECT id, max(lower(trim(estado)) = 'cancelada')::INTEGER
    FROM bookings WHERE id IS NOT NULL AND estado IS NOT NULL GROUP BY id
"""


def is_held_out(booking):
    return booking.get("id") is not None and booking["id"] % 5 == 0


def write_tables_with_modified_holdout(tables_dir, **overrides):
    """Write the edge-case tables, overriding the given non-null fields in held-out bookings."""
    tables = awkward.tables()
    for booking in filter(is_held_out, tables["bookings"]):
        booking.update(
            {
                name: value
                for name, value in overrides.items()
                if booking[name] is not None
            }
        )
    return write_tables(tables_dir, **tables)


def test_cancellation_model_auc_and_calibration(spark, medium_tables):
    _, labels, probs = map(
        np.array, zip(*rows_of(jobs.cancellation_model(spark, medium_tables)))
    )
    negative_probs = np.sort(probs[labels == 0])
    auc = np.searchsorted(negative_probs, probs[labels == 1]).mean() / len(
        negative_probs
    )
    training_labels = [
        label
        for booking_id, label in rows_of(run_sql(LABELS_SQL, medium_tables))
        if booking_id % 5
    ]
    assert auc >= 0.65
    assert probs.mean() == pytest.approx(np.mean(training_labels), abs=0.02)


def test_every_held_out_booking_is_scored(spark, any_tables):
    predictions = rows_of(jobs.cancellation_model(spark, any_tables))
    held_out = [
        row for row in rows_of(run_sql(LABELS_SQL, any_tables)) if row[0] % 5 == 0
    ]
    assert_same_rows([row[:2] for row in predictions], held_out)
    assert all(0 <= prob <= 1 for *_, prob in predictions)


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_tables, tmp_path):
    baseline_probs, modified_probs = (
        dict(rows_of(jobs.cancellation_model(spark, tables_dir).drop("label")))
        for tables_dir in (
            awkward_tables,
            write_tables_with_modified_holdout(tmp_path, estado="cancelada"),
        )
    )
    assert baseline_probs == pytest.approx(modified_probs, abs=1e-6)


def load_tourist_histories(tables_dir):
    """Return the active service IDs and each tourist's training and held-out service IDs."""
    services = [s for s in load(tables_dir, "services") if s["serviceid"] is not None]
    service_ids = {service["serviceid"] for service in services}
    training = defaultdict(set)
    held_out = defaultdict(set)
    for booking in load(tables_dir, "bookings"):
        if booking["_idTurista"] is not None and booking["_idServicio"] in service_ids:
            split = held_out if is_held_out(booking) else training
            split[booking["_idTurista"]].add(booking["_idServicio"])
    return {s["serviceid"] for s in services if s["estado"] == 1}, training, held_out


def get_validated_recommendations(spark, tables_dir):
    active_ids, training, _ = load_tourist_histories(tables_dir)
    recommendations = defaultdict(list)
    for tourist, rank, service in sorted(
        rows_of(jobs.service_recommendations(spark, tables_dir))
    ):
        recommendations[tourist].append(service)
        assert rank == len(recommendations[tourist])
    assert recommendations.keys() <= training.keys()
    for tourist, booked_ids in training.items():
        candidate_count = len(active_ids) - len(booked_ids & active_ids)
        assert (
            len(recommendations[tourist])
            == len(set(recommendations[tourist]))
            == min(10, candidate_count)
        )
        assert all(
            service in active_ids and service not in booked_ids
            for service in recommendations[tourist]
        )
    return recommendations


def test_recommendation_lists_are_complete(spark, any_tables):
    get_validated_recommendations(spark, any_tables)


def test_recommendations_outperform_popularity_baseline(spark, medium_tables):
    recommendations = get_validated_recommendations(spark, medium_tables)
    active_ids, training, held_out = load_tourist_histories(medium_tables)
    guest_counts = Counter(
        service for booked_ids in training.values() for service in booked_ids
    )
    popularity_ranking = sorted(
        active_ids, key=lambda service: (-guest_counts[service], service)
    )
    hits = baseline_hits = 0
    for tourist, booked_ids in training.items():
        unbooked_ids = (
            service for service in popularity_ranking if service not in booked_ids
        )
        hits += not held_out[tourist].isdisjoint(recommendations[tourist])
        baseline_hits += not held_out[tourist].isdisjoint(islice(unbooked_ids, 10))
    assert hits >= 1.2 * baseline_hits


def test_long_booking_histories_are_not_truncated(spark, either_size):
    booked_pairs = [
        (tourist, service) for tourist in (1, 2, 3) for service in range(640)
    ]
    booked_pairs += [
        (tourist, service) for tourist in range(4, 9) for service in range(700, 710)
    ]
    bookings_df = make_df(
        spark, "_idTurista bigint, _idServicio bigint", [*booked_pairs, (0, 639)]
    )
    services_df = make_df(
        spark, "serviceid bigint, estado int", [(n, 1) for n in range(710)]
    )
    recommendations_df = recommend(bookings_df, services_df).filter("idTurista = 0")
    assert_same_rows(recommendations_df, [(0, n + 1, n) for n in range(10)])


def test_held_out_bookings_do_not_leak_into_recommendations(
    spark, awkward_tables, tmp_path
):
    modified_dir = write_tables_with_modified_holdout(tmp_path, _idServicio=70)
    assert_same_rows(
        jobs.service_recommendations(spark, modified_dir),
        jobs.service_recommendations(spark, awkward_tables),
    )


def items(text):
    return frozenset(item.strip(" ").lower() for item in (text or "").split(",")) - {""}


def spread(points):
    """Return the weighted sum of squared distances to the centroid for (item set, weight) pairs."""
    item_counts = Counter()
    for point, weight in points:
        item_counts.update(dict.fromkeys(point, weight))
    total_weight = sum(weight for _, weight in points)
    return sum(count - count**2 / total_weight for count in item_counts.values())


def test_every_nonempty_interest_list_is_assigned_a_segment(spark, any_tables):
    rows = rows_of(jobs.interest_segments(spark, any_tables))
    counts = Counter(search["intereses"] for search in load(any_tables, "searches"))
    assert_same_rows(
        [row[:2] for row in rows], [row for row in counts.items() if items(row[0])]
    )
    assignments = {(items(text), segment) for text, _, segment in rows}
    assert len(assignments) == len(dict(assignments))
    assert {segment for _, segment in assignments} <= set(range(8))


def test_segments_explain_interest_variance(spark, medium_tables):
    segments = defaultdict(list)
    for text, count, segment in rows_of(jobs.interest_segments(spark, medium_tables)):
        segments[segment].append((items(text), count))
    total_sum_of_squares = spread(
        [point for points in segments.values() for point in points]
    )
    assert sum(map(spread, segments.values())) <= 0.87 * total_sum_of_squares


def test_encode_does_not_truncate_large_vocabulary(spark):
    items_df = spark.range(300_000).selectExpr("array(concat('item ', id)) AS items")
    nonzero_counts_df = encode(items_df).select(Summarizer.numNonZeros(col("features")))
    assert sum(nonzero_counts_df.first()[0].toArray()) == 300_000
