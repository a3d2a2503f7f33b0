"""Tests that the consumer shuffles only the rows affected by its messages, not entire tables."""

from tests.costs import recorded_stages
from tests.support import assert_same_rows, make_df, rows_of
from tourmart.operators.joins import split_by_bloom_filter
from tourmart.routes import BOOKINGS
from tourmart.streaming.consumer import start_consumer
from tourmart.streaming.recovery import reconcile

STORED_ROW_COUNT = 20_000


def test_bloom_filter_split_keeps_all_matches_without_shuffling_table(spark):
    rows = [(n, n % 1000) for n in range(STORED_ROW_COUNT)] + [
        (None, 7),
        (None, None),
        (5, None),
    ] * 2
    keys_df = make_df(
        spark, "a bigint, b bigint", [(5, None), (2**40, None), (None, 7)]
    )
    with recorded_stages(spark) as stages:
        candidates, unmatched = map(
            rows_of,
            split_by_bloom_filter(make_df(spark, "a int, b bigint", rows), keys_df),
        )
    assert_same_rows(candidates + unmatched, rows)
    assert not any(a == 5 or b == 7 for a, b in unmatched)
    assert (
        len(candidates) + sum(stage.rows_shuffled for stage in stages)
        < STORED_ROW_COUNT / 100
    )
