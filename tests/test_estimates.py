"""Tests that approximate aggregations match the exact results within their error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.support import assert_matches_sql, load, rows_of, run_sql
from tourmart.plans.insights import jobs


@pytest.fixture(params=["medium", "awkward", "empty"])
def tables_dir(request):
    return request.getfixturevalue(f"{request.param}_tables")


def test_approx_provider_guests_within_error_bounds(spark, tables_dir):
    sql = """
        SELECT idProveedor, count(DISTINCT _idTurista)
        FROM bookings JOIN services ON serviceid = _idServicio
        WHERE idProveedor <> 0 AND _idTurista IS NOT NULL
        GROUP BY ROLLUP (idProveedor)
    """
    estimates = rows_of(jobs.approx_provider_guests(spark, tables_dir))
    exact_counts = dict(rows_of(run_sql(sql, tables_dir)))
    assert len(estimates) == len(exact_counts)
    assert dict(estimates) == pytest.approx(exact_counts, rel=0.05, abs=1)


def test_approx_frequent_interests_matches_sql_on_long_tail_data(spark, medium_tables):
    assert_matches_sql(jobs.approx_frequent_interests, spark, medium_tables)


def test_approx_delivery_lag_within_error_bounds(spark, tables_dir):
    lags_by_queue = defaultdict(list)
    for message in load(tables_dir, "messages"):
        if message["sent_at"]:
            lag = message["received_at"] - message["sent_at"]
            lags_by_queue[message["queue"]].append(lag // timedelta(microseconds=1))
    for queue, lag_count, *estimates in rows_of(
        jobs.approx_delivery_lag(spark, tables_dir)
    ):
        sorted_lags = sorted(lags_by_queue.pop(queue))
        assert lag_count == len(sorted_lags)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * lag_count))
            max_rank = min(lag_count, math.ceil((quantile + 0.005) * lag_count))
            assert sorted_lags[min_rank - 1] <= estimate <= sorted_lags[max_rank - 1]
    assert not lags_by_queue
