"""Tests for job costs: rows read per task and how often the bookings are shuffled."""

import random

import pyarrow.parquet as pq
import pytest

from tests.costs import recorded_stages
from tests.support import settings, write_tables
from tourmart.catalog import all_jobs

BOOKINGS, SERVICES, TOURISTS = 30_000, 150, 2_000


@pytest.fixture(scope="module")
def many_bookings(tmp_path_factory):
    rand = random.Random(0).randrange
    statuses = "cancelada", "confirmada"
    tables_dir = write_tables(
        tmp_path_factory.mktemp("many-bookings"),
        bookings=[
            (n, rand(SERVICES), rand(TOURISTS), statuses[rand(2)])
            for n in range(BOOKINGS)
        ],
        services=[(n, n, n % 5 + 1, f"s{n}", 1) for n in range(SERVICES)],
        tourists=[
            (n, f"g{rand(9)}", f"p{rand(9)}", f"e{rand(9)}") for n in range(TOURISTS)
        ],
        booking_patches=[{"seq": n, "id": n, "estado": "pendiente"} for n in range(20)],
    )
    path = f"{tables_dir}/bookings.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=1000)
    return tables_dir


@pytest.fixture
def stages_of(spark, many_bookings):
    def run_job(name, conf=None):
        conf = {"spark.sql.autoBroadcastJoinThreshold": -1} | (conf or {})
        with settings(spark, conf), recorded_stages(spark) as stages:
            all_jobs()[name](spark, many_bookings).first()
        return stages

    return run_job


@pytest.mark.parametrize(
    "name",
    [
        "provider_scorecard",
        "mixed_key_upsert",
        "table_profile",
        "booking_fanout",
    ],
)
def test_rows_per_task_are_bounded_at_low_parallelism(stages_of, name):
    conf = {
        "spark.tourmart.bytesPerTask": 32 << 10,
        "spark.sql.leafNodeDefaultParallelism": 1,
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    assert (
        max(stage.rows_read / stage.tasks for stage in stages_of(name, conf))
        < BOOKINGS / 4
    )


def test_cancellation_model_shuffles_examples_three_times(stages_of):
    stages = stages_of("cancellation_model")
    assert sum(stage.rows_shuffled > 0.7 * BOOKINGS for stage in stages) == 3


def test_recommendation_candidates_are_not_shuffled(stages_of):
    stages = stages_of("service_recommendations", {"spark.sql.shuffle.partitions": 2})
    pairs_per_task = SERVICES * (SERVICES - 1) // 2
    assert all(
        s.rows_shuffled <= max(BOOKINGS, s.tasks * pairs_per_task) for s in stages
    )


def test_walk_rank_iterations_do_not_shuffle_edges(stages_of):
    assert (
        sum(stage.rows_shuffled for stage in stages_of("service_walk_rank"))
        < 3 * BOOKINGS
    )


def test_provider_export_avoids_aggregating_by_service_and_guest_attribute(stages_of):
    stages = stages_of("export_provider_documents", {"spark.sql.shuffle.partitions": 2})
    assert sum(stage.rows_shuffled >= SERVICES * 3 * 9 for stage in stages) <= 3
