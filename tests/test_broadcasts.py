"""Iterative steps must avoid broadcasts, which collect a table to the driver on each iteration."""

from tests.costs import recorded_stages
from tests.support import assert_same_rows, make_df
from tourmart.operators.components import connected_components
from tourmart.operators.joins import lookup_join


def test_lookup_join_broadcasts_small_table_unless_disabled(spark):
    for broadcast in (True, False):
        with recorded_stages(spark) as stages:
            joined_df = lookup_join(
                spark.range(50), spark.range(5), "id", broadcast=broadcast
            )
            assert joined_df.count() == 5
        assert any(stage.broadcasts for stage in stages) == broadcast


def test_connected_components_does_not_broadcast(spark):
    edges_df = make_df(spark, "a bigint, b bigint", [(n, n + 1) for n in range(6)])
    with recorded_stages(spark) as stages:
        components_df = connected_components(edges_df)
    assert_same_rows(components_df, [(n, 0) for n in range(1, 7)])
    assert stages and not any(stage.broadcasts for stage in stages)
