from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import assert_same_rows, make_df, settings, write_tables
from tourmart.catalog import all_jobs
from tourmart.plans.reports.jobs import ingest_then_report
from tourmart.session import map_concurrently
from tourmart.sources import scratch
from tourmart.sources.files import ClusterPath
from tourmart.sources.outputs import OutputFolder
from tourmart.sources.tables import read_table


def test_publish_creates_versions_with_replace_and_append(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.publish({"a": spark.range(1)}, {"b": spark.range(2)}, batch="first")
    output.publish({"a": output.read("a").union(spark.range(4))}, {"b": spark.range(3)})
    assert [output.read(name, v).count() for v in (1, 2) for name in "ab"] == [
        1,
        2,
        5,
        5,
    ]
    assert (output.version, output.last_batch) == (2, "first")
    assert "a" in output and "c" not in output
    with pytest.raises(FileNotFoundError):
        output.read("c")


def test_append_supports_schema_evolution(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    for column in ("old", "new"):
        output.publish(append={"a": spark.range(1).withColumn(column, lit(column))})
    assert_same_rows(output.read("a"), [(0, "old", None), (0, None, "new")])


def test_failed_publish_leaves_tables_unchanged(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path)).publish({"a": spark.range(1)})
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(1).filter(raise_error("made-up failure").isNull())
        output.publish({"a": spark.range(5), "b": failing_df})
    assert (output.version, output.read("a").count(), "b" in output) == (1, 1, False)


def test_unused_paths_are_listed_but_not_deleted(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.publish({"a": spark.range(1)}, {"b": spark.range(1)})
    superseded = output.paths("a")
    output.publish({"a": spark.range(1)}, {"b": spark.range(1)})
    assert output.unused_paths() == superseded
    assert output.read("a", version=1).count() == 1


def test_retraction_removes_one_occurrence_of_row(spark, tmp_path):
    def to_df(*values):
        return make_df(spark, "n int, note string", [(n, None) for n in values])

    output = OutputFolder(spark, f"{tmp_path}/año 1").publish(
        {"a": to_df(1, 1, 2, None)}
    )
    output.publish(append={"a": to_df(2, 3)}, retract={"a": to_df(1, 2, None)})
    assert_same_rows(output.read("a"), to_df(1, 2, 3))
    assert output.unused_paths() == []
    superseded = output.paths("a") + output.paths("a", retracted=True)
    assert output.publish({"a": output.read("a")}).unused_paths() == superseded


def test_latest_version_is_found_without_listing_manifests(
    spark, tmp_path, monkeypatch
):
    OutputFolder(spark, str(tmp_path)).publish({"a": spark.range(1)})
    manifest = (tmp_path / "_manifests" / "00000001.json").read_text()
    for version in range(2, 10_001):
        (tmp_path / "_manifests" / f"{version:08d}.json").write_text(manifest)
    exists, probes = ClusterPath.exists, []
    monkeypatch.delattr(ClusterPath, "children")
    monkeypatch.setattr(
        ClusterPath, "exists", lambda path: probes.append(path) or exists(path)
    )
    output = OutputFolder(spark, str(tmp_path))
    assert output.version == 10_000 and len(probes) < 30
    probes.clear()
    assert (
        output.publish(append={"a": spark.range(1)}).read("a").count() == 2
        and len(probes) < 6
    )


def test_publish_rejects_table_shadowed_by_existing_file(spark, tmp_path):
    folder = write_tables(tmp_path, services=[(1, 1, 3, "Yoga", 1)])
    with pytest.raises(ValueError, match="another output folder"):
        ingest_then_report(spark, folder, folder)
    assert OutputFolder(spark, folder).version == 0


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = ClusterPath(spark, str(tmp_path / "note"))
    path.create_text("año")
    with pytest.raises(FileExistsError):
        path.create_text("other")
    assert path.read_text() == "año"


def test_scratch_scope_cleans_up_only_its_own_data(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": tmp_path}):
            unscoped_df = scratch.materialize(spark.range(3), "lasting")
            with scratch.scratch_scope(spark):
                map_concurrently(
                    spark, partial(scratch.materialize, unscoped_df), ["passing"]
                )
                assert len(list(tmp_path.glob("*/passing-*"))) == 1
    assert not list(tmp_path.glob("*/passing-*"))
    assert Path(unscoped_df.inputFiles()[0].removeprefix("file:")).is_relative_to(
        tmp_path
    )
    assert unscoped_df.count() == 3


@pytest.mark.parametrize(
    "name", ["replay_rejects", "service_walk_rank", "provider_identity_groups"]
)
def test_job_cleans_up_intermediate_scratch_data(spark, awkward_tables, tmp_path, name):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": tmp_path}):
            result = all_jobs()[name](spark, awkward_tables)
    assert len({file.parent for file in tmp_path.rglob("*.parquet")}) == 1
    assert result.count() > 0
