"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import settings
from tourmart.catalog import all_jobs
from tourmart.operators.messages import MAX_PARSES


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(name):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            all_jobs()[name](spark, small_tables).explain()
        return capsys.readouterr().out

    return explain


def test_validation_parses_each_layer_once_without_python_udfs_or_shuffle(plan_of):
    plan = plan_of("detect_key")
    assert "Python" not in plan and "Exchange" not in plan
    # The second from_json only runs for bodies with a number that VARIANT would round.
    assert (
        plan.count("from_json") == 2
        and plan.count("THEN transform_values(from_json") == 1
    )
    # One parse per encoding layer, plus one that only runs when the body is not a JSON object.
    assert plan.count("parseJson") == MAX_PARSES + 1


def test_queue_filter_is_pushed_down(plan_of):
    assert "EqualTo(queue,queue_servicioxpreferencia)" in plan_of(
        "flatten_service_preferences"
    )


def test_admin_dashboard_scans_one_column_once(plan_of):
    assert re.findall(r"ReadSchema: (\S+)", plan_of("admin_dashboard")) == [
        "struct<estado:int>"
    ]


@pytest.mark.parametrize("name", ["top_requested_services", "top_active_providers"])
def test_rankings_avoid_global_sort(plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(name)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame that is written, in write order."""
    original_write, plans = DataFrame.write.fget, []

    def spy_write(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(spy_write))
    return plans


@pytest.mark.parametrize(
    "name", ["top_services_per_country", "services_booked_together"]
)
def test_window_group_limit_applies_before_shuffle(plan_of, written_plans, name):
    plans = [plan_of(name), *written_plans[-1:]]
    assert re.search(r"WindowGroupLimit .* Partial", "".join(plans))


def test_mixed_key_upsert_shuffles_full_rows_twice_and_writes_them_once(
    spark, small_tables, written_plans
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        all_jobs()["mixed_key_upsert"](spark, small_tables)
    full_schema = "struct<id:bigint,_idServicio:bigint,_idTurista:bigint,estado:string>"
    (plan,) = [plan for plan in written_plans if full_schema in plan]
    assert (
        plan.count(full_schema) == 1
        and plan.partition(full_schema)[0].count("Exchange") == 2
    )


@pytest.mark.parametrize(
    "name", ["bookings_with_service", "provider_bookings_by_gender"]
)
def test_only_hot_keys_are_broadcast_above_threshold(plan_of, as_if_large, name):
    broadcasts = [
        line for line in plan_of(name).splitlines() if "BroadcastHashJoin" in line
    ]
    assert broadcasts and all("_hot_key" in line for line in broadcasts)
