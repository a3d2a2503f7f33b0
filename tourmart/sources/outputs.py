"""Versioned output folders with atomic multi-table commits.

Spark writes each table to a new subfolder, then a small manifest commits the current list of
paths. As a result, readers never see a partial write, a failed run changes nothing, a job can read
the table it is replacing, and earlier versions stay readable::

    output/_manifests/00000002.json
    output/services/00000001-5f1c09aa/part-*.parquet
    output/services/00000002-b07e3d41/part-*.parquet
    output/services/00000002-b07e3d41-retracted/part-*.parquet

A table consists of the rows in its data folders minus the rows in its retraction folders. Only one
job may write to an output folder at a time.
"""

import json
import re
from collections.abc import Collection, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructField, StructType

from tourmart.operators.joins import filter_by_keys
from tourmart.session import map_concurrently
from tourmart.sources.files import ClusterPath
from tourmart.sources.scratch import scratch_path

SIGN = "_sign"

# Dashboards distinguish nulls from missing fields, so JSON is written with explicit nulls.
_FORMAT_OPTIONS = {"json": {"ignoreNullFields": "false", "mode": "FAILFAST"}}
_SUBFOLDER = re.compile(r"(?P<version>\d{8})-[0-9a-f]{8}(-retracted)?")


def compute_net_counts(signed_df: DataFrame) -> DataFrame:
    """Sum ``SIGN`` for each distinct row and return the rows with a positive net count."""
    totals = signed_df.groupBy(*signed_df.drop(SIGN).columns).agg(
        F.sum(SIGN).alias(SIGN)
    )
    return totals.filter(col(SIGN) > 0)


class OutputFolder:
    """The published tables under ``path``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = (path or scratch_path(spark, "output")).rstrip("/")
        self._known_version = 0
        self._last_read = 0, json.dumps({"batch": None, "tables": {}})

    @property
    def version(self) -> int:
        """The latest version number, or 0 if nothing has been published.

        Versions are contiguous, so an exponential search from the last known version avoids a
        directory listing.
        """
        version = self._known_version
        step = 1
        growing = True
        while step:
            if self._manifest_file(version + step).exists():
                version += step
            else:
                growing = False
            step = step * 2 if growing else step // 2
        self._known_version = version
        return version

    @property
    def last_batch(self) -> str | None:
        """The most recent ``batch`` label passed to ``publish``."""
        return self._manifest()["batch"]

    def __contains__(self, name: str) -> bool:
        return name in self._manifest()["tables"]

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table as of ``version``, defaulting to the latest."""
        table = self._table(name, version)
        df = self._load(table, self._resolve(table["paths"]))
        if not table.get("retracted"):
            return df
        # Only rows whose hash matches a retracted row need to be compared and counted. Hashes
        # are faster to sort than whole rows.
        retracted_df = self._load(table, self._resolve(table["retracted"]))
        retracted_hashes = retracted_df.select(
            xxhash64(*df.columns).alias("_retracted")
        )
        hash_matches = xxhash64(*df.columns) == col("_retracted")
        remaining_df = df.join(retracted_hashes, hash_matches, "left_semi").exceptAll(
            retracted_df
        )
        return df.join(retracted_hashes, hash_matches, "left_anti").union(remaining_df)

    def read_signed(self, name: str) -> DataFrame:
        """Read a table's added and retracted rows, with ``SIGN`` set to 1 and -1 respectively.

        This requires no join. Summing ``SIGN`` over identical rows gives their count in the table.
        """
        df = self.read_paths(name, self.paths(name)).withColumn(SIGN, lit(1))
        if retracted_paths := self.paths(name, retracted=True):
            df = df.union(
                self.read_paths(name, retracted_paths).withColumn(SIGN, lit(-1))
            )
        return df

    def read_paths(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read all rows from the given ``paths`` of a table."""
        return self._load(self._table(name), paths)

    def unseen(self, name: str, log_df: DataFrame) -> DataFrame:
        """Deduplicate a stored log and drop rows whose ``seq`` is already in table ``name``."""
        if name not in self:
            return log_df.distinct()
        existing_seqs = filter_by_keys(self.read(name).select("seq"), log_df, "seq")
        return log_df.distinct().join(existing_seqs, "seq", "left_anti")

    def publish(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        *,
        retract: Mapping[str, DataFrame] | None = None,
        retire: Collection[str] = (),
        sort_keys: Mapping[str, str] | None = None,
        file_format: str = "parquet",
        partition_by: str | None = None,
        batch: str | None = None,
    ) -> "OutputFolder":
        """Atomically commit table replacements, appends and retractions as one new version.

        Appended rows may add or omit columns; missing values are read as null. The paths in
        ``retire`` are dropped from the manifest. Each file of a table in ``sort_keys`` is sorted
        by that column to enable data skipping on lookups. ``batch`` is recorded with the version
        so that a stream can detect a replayed batch.
        """
        append, retract, sort_keys = dict(append or {}), retract or {}, sort_keys or {}
        table_dfs = dict(replace or {}) | append
        version = self.version + 1
        manifest = self._manifest(version - 1)
        tables = manifest["tables"]
        subfolder = f"{version:08d}-{uuid4().hex[:8]}"
        for name in table_dfs.keys() - tables.keys():
            if ClusterPath(self.spark, f"{self.path}/{name}.parquet").exists():
                raise ValueError(
                    f"{self.path} holds {name}.parquet; choose another output folder"
                )

        def write_table(task: tuple[str, DataFrame, str]) -> None:
            name, df, folder = task
            df = df.sortWithinPartitions(sort_keys[name]) if name in sort_keys else df
            writer = df.write.options(**_FORMAT_OPTIONS.get(file_format, {}))
            writer.save(
                f"{self.path}/{name}/{folder}", file_format, partitionBy=partition_by
            )

        tasks = [(*entry, subfolder) for entry in table_dfs.items()]
        tasks += [(*entry, f"{subfolder}-retracted") for entry in retract.items()]
        map_concurrently(self.spark, write_table, tasks)
        for name, table_df in table_dfs.items():
            if name not in append or name not in tables:
                tables[name] = {"format": file_format, "columns": {}, "paths": []}
            tables[name]["columns"] |= {
                field.name: field.jsonValue() for field in table_df.schema
            }
            tables[name]["paths"].append(f"{name}/{subfolder}")
        for name in retract:
            tables[name].setdefault("retracted", []).append(
                f"{name}/{subfolder}-retracted"
            )
        for table in tables.values():
            for key in table.keys() & {"paths", "retracted"}:
                table[key] = [
                    path for path in table[key] if f"{self.path}/{path}" not in retire
                ]
        self._record(version, {"batch": batch or manifest["batch"], "tables": tables})
        return self

    def paths(self, name: str, retracted: bool = False) -> list[str]:
        """List a table's data folders, or its retraction folders if ``retracted``, oldest first."""
        return self._resolve(
            self._table(name).get("retracted" if retracted else "paths", [])
        )

    def unused_paths(self) -> list[str]:
        """List folders left by old versions and failed runs, for a retention policy to delete."""
        version, unused = self.version, []
        for name, table in self._manifest(version)["tables"].items():
            children = ClusterPath(self.spark, f"{self.path}/{name}").children()
            matches = filter(None, map(_SUBFOLDER.fullmatch, children))
            candidates = {
                f"{name}/{m[0]}" for m in matches if int(m["version"]) <= version
            }
            unused += sorted(
                candidates.difference(table["paths"], table.get("retracted", []))
            )
        return self._resolve(unused)

    def _resolve(self, paths: Sequence[str]) -> list[str]:
        return [f"{self.path}/{path}" for path in paths]

    def _table(self, name: str, version: int | None = None) -> dict:
        table = self._manifest(version)["tables"].get(name)
        if table is None:
            raise FileNotFoundError(f"No table {name!r} in {self.path}")
        return table

    def _load(self, table: dict, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.load(
            list(paths),
            format=table["format"],
            schema=StructType(
                [StructField.fromJson(c) for c in table["columns"].values()]
            ),
            **_FORMAT_OPTIONS.get(table["format"], {}),
        )

    def _manifest_file(self, version: int) -> ClusterPath:
        return ClusterPath(self.spark, f"{self.path}/_manifests/{version:08d}.json")

    def _manifest(self, version: int | None = None) -> dict:
        version = self.version if version is None else version
        cached_version, manifest_json = self._last_read
        if cached_version != version:
            manifest_json = self._manifest_file(version).read_text()
            self._last_read = version, manifest_json
        return json.loads(manifest_json)

    def _record(self, version: int, manifest: dict) -> None:
        self._manifest_file(version).create_text(json.dumps(manifest))
