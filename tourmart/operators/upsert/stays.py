"""Data model for tracing rows through a change log whose key column switches often.

- A *track* represents all rows that start with the same key values at the same ``seq`` (``born``).
  They all match the same changes, so they are traced once.
- A *key interval* (or stay) records that a track has ``key_value`` in column ``key_name`` from
  ``since`` to ``until``.
- A *stamp* is a column value paired with the ``seq`` of the change that wrote it.

Once the intervals are known, the merge reduces to as-of joins: a track takes the latest values
written during its intervals, and a change outside every interval inserts a row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, coalesce, col, lit, struct, when

from tourmart.functions.stamps import value_with_seq
from tourmart.operators.joins import lookup_join
from tourmart.operators.reshape import union_all
from tourmart.operators.timeline import START, Timeline, before, up_to
from tourmart.sources.scratch import materialize

KEY_COLUMNS = ["key_name", "key_value"]
# Preserved through tracing: the stored keys that a row represents, or null for inserted rows.
ORIGIN_COLUMN = "_origin"


@dataclass(frozen=True)
class KeyedLog:
    """Deduplicated keyed ``changes`` to a table with ``columns``, using ``keys`` as join keys."""

    changes: DataFrame
    keys: Sequence[str]
    columns: Sequence[str]
    timeline: Timeline

    @classmethod
    def of(cls, keyed: DataFrame, keys: Sequence[str]) -> "KeyedLog":
        """Materialize the changes, with ``key_value`` cast to a type common to all key columns."""
        key_types = {keyed.schema[key].dataType for key in keys}
        common_type = key_types.pop() if len(key_types) == 1 else "string"
        value = coalesce(
            *(when(col("key_name") == k, col(k).cast(common_type)) for k in keys)
        )
        changes = materialize(keyed.withColumn("key_value", value), "keyed-changes")
        columns = [name for name in keyed.columns if name not in ("seq", "key_name")]
        return cls(changes, keys, columns, Timeline.of(changes))

    def part(self, condition: Column) -> "KeyedLog":
        return replace(self, changes=self.changes.filter(condition))

    def keyed_on(self, key: str) -> DataFrame:
        return self.changes.filter(col("key_name") == key)

    def as_key(self, key: str, value: Column) -> list[Column]:
        """Build the ``key_name`` and ``key_value`` columns for a value of the column ``key``."""
        common_type = self.changes.schema["key_value"].dataType
        return [lit(key).alias("key_name"), value.cast(common_type).alias("key_value")]

    def track(self, start_seq: Column, values: Mapping[str, Column]) -> Column:
        """Build a ``track`` starting at ``start_seq``. Keys missing from ``values`` are null."""
        schema = self.changes.schema
        keys = (
            values.get(k, lit(None)).cast(schema[k].dataType).alias(k)
            for k in self.keys
        )
        return struct(start_seq.alias("born"), *keys).alias("track")

    def with_tracks(self, reachable: DataFrame) -> DataFrame:
        """Materialize rows with their ``track``, which omits unreferenced key values."""
        track = self.track(lit(START), {key: col("named")[key] for key in self.keys})
        return materialize(reachable.select("*", track).drop("named"), "reachable-rows")

    def outside_stays(self, changes: DataFrame, intervals: DataFrame) -> DataFrame:
        """Return the changes whose key matches no track at their ``seq``."""
        interval_bounds = intervals.groupBy(
            *KEY_COLUMNS, col("since").alias("seq")
        ).agg(F.max("until").alias("end"))
        joined = self.timeline.as_of(
            changes, interval_bounds, KEY_COLUMNS, {"held_until": before(F.max, "end")}
        )
        is_matched = coalesce(col("held_until") >= col("seq"), lit(False))
        return joined.filter(~is_matched).drop("held_until")

    def supplied_during(
        self, intervals: DataFrame, changes: DataFrame, *keep_columns: str
    ) -> DataFrame:
        """Return ``keep_columns`` and the latest stamp per table column within each interval."""
        latest = {name: up_to(F.max, value_with_seq(name)) for name in self.columns}
        joined = self.timeline.as_of(
            intervals, changes, KEY_COLUMNS, latest, at="until"
        )
        return joined.select(*keep_columns, *self.stamps_from(col("since")))

    def stamps_from(self, min_seq: Column) -> list[Column]:
        """Return each table column's stamp, or null if it is older than ``min_seq``."""
        return [when(col(n)["seq"] >= min_seq, col(n)).alias(n) for n in self.columns]

    def apply(
        self, rows: DataFrame, stamps: Sequence[DataFrame], *track_columns: str
    ) -> DataFrame:
        """Update each row with the latest ``stamps`` across the tracks in its ``track_columns``."""
        latest = struct(*(F.max(name).alias(name) for name in self.columns))
        updates = union_all(stamps).dropna("all", subset=self.columns)
        by_track = materialize(
            updates.groupBy("track").agg(latest.alias("latest")), "stamps"
        )
        joined = rows
        for track in track_columns:
            values = by_track.toDF(track, f"{track}_latest")
            joined = lookup_join(joined, values, track, "left", skewed_like=rows)

        def resolve_value(name: str) -> Column:
            stamp = array_max(
                array(*(col(f"{track}_latest")[name] for track in track_columns))
            )
            return coalesce(stamp["value"], name).alias(name)

        return joined.select(*map(resolve_value, self.columns), ORIGIN_COLUMN)
