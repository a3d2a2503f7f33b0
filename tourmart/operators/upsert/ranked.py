"""Merge a change log with ranked key columns in a fixed number of passes.

For bookings the ranks are booking id (top), service (middle) and tourist (bottom): a change may
update keys ranked below its own, never above. The key intervals of each rank can therefore be
derived from the rank above it. With two key columns there is no top rank.

Rows are never joined to every change of a hot key. A *key update* is a change that overwrites a
lower-ranked key, and the work it causes is shared between rows:

- Rows with the same top value match the same changes once its key updates have overwritten both
  lower keys. From then on they are traced as one *shared track*.
- Between two key updates on one middle value, all rows that hold it throughout have the same
  bottom value. This *bridge interval* is traced once, and an as-of join applies the result to them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tourmart.functions.stamps import value_with_seq, any_non_null
from tourmart.operators.joins import lookup_join
from tourmart.operators.reshape import union_all
from tourmart.operators.timeline import END, START, after, onward, up_to
from tourmart.operators.upsert.single_key import Upserted, find_unmatched_changes
from tourmart.operators.upsert.stays import KEY_COLUMNS, KeyedLog
from tourmart.sources.scratch import materialize

MAX_KEYS = 3


def merge(rows: DataFrame, log: KeyedLog) -> Upserted:
    """Merge ``log`` into rows that have a ``track`` column. ``log.keys`` must be in rank order."""
    if len(log.keys) == MAX_KEYS:
        return _merge_from_top(rows, log)
    middle, bottom = log.keys
    track = col("track")
    tracks = rows.select("track").distinct()
    segments = tracks.select(
        "track",
        *log.as_key(middle, track[middle]),
        lit(START).alias("since"),
        lit(END).alias("until"),
        track[bottom].alias("assigned"),
    )
    stamps, inserts = _trace_lower_ranks(segments, log)
    return Upserted(
        log.apply(union_all([rows, inserts]), stamps, "track"), inserts.select("seq")
    )


def _merge_from_top(rows: DataFrame, log: KeyedLog) -> Upserted:
    top = log.keys[0]
    changes = log.keyed_on(top)
    # The top key is never updated, so only the first change for an unmatched value inserts. No
    # other change can match a row that has only this key, so it is safe to add the row up front.
    first_changes = changes.groupBy(top).agg(F.min("seq").alias("seq"))
    top_inserts = materialize(
        find_unmatched_changes(rows, first_changes, top), "inserts"
    )
    placeholder_rows = top_inserts.select(log.track(lit(START), {top: col(top)}))
    rows = union_all([rows, placeholder_rows])

    segments = materialize(
        _split_into_segments(rows.select("track").distinct(), log), "legs"
    )
    stamps, inserts = _trace_lower_ranks(segments, log)
    top_stamps = changes.select(
        _shared_track(log, col(top)),
        *(value_with_seq(name).alias(name) for name in log.columns),
    )
    rows = union_all([rows, inserts]).withColumn(
        "shared", _shared_track(log, col("track")[top])
    )
    return Upserted(
        log.apply(rows, [*stamps, top_stamps], "track", "shared"),
        top_inserts.select("seq").unionByName(inserts.select("seq")),
    )


def _shared_track(log: KeyedLog, top_value: Column) -> Column:
    return log.track(lit(END), {log.keys[0]: top_value})


def _split_into_segments(tracks: DataFrame, log: KeyedLog) -> DataFrame:
    """Split tracks into segments at each key update on their top value.

    A segment is a middle-key interval, with the bottom value ``assigned`` at its start, if any.
    """
    top, middle, bottom = log.keys
    key_updates = (
        log.keyed_on(top)
        .filter(any_non_null(middle, bottom))
        .select(top, "seq", middle, bottom)
    )
    start_rows = key_updates.select(top, lit(START).alias("seq")).distinct()
    windowed = log.timeline.scan(
        union_all([key_updates, start_rows]),
        [top],
        {
            "next_move": after(F.min, "seq"),
            "first_middle": up_to(F.min, value_with_seq(middle)),
            "last_middle": up_to(F.max, value_with_seq(middle)),
            "last_bottom": up_to(F.max, value_with_seq(bottom)),
        },
    )
    # An earlier bottom value may have been overwritten by a change on the row's stored middle key.
    is_shared = coalesce(col("last_bottom.seq") >= col("first_middle.seq"), lit(False))
    track = col("track")
    since = coalesce("seq", lit(START))
    unshared = lookup_join(
        tracks.withColumn(top, track[top]), windowed.filter(~is_shared), top, "left"
    )
    shared = windowed.filter(is_shared).withColumn(
        "track", _shared_track(log, col(top))
    )
    return unshared.unionByName(shared).select(
        "track",
        *log.as_key(middle, coalesce("last_middle.value", track[middle])),
        since.alias("since"),
        coalesce("next_move", lit(END)).alias("until"),
        when(since == START, track[bottom]).otherwise(col(bottom)).alias("assigned"),
    )


def _trace_lower_ranks(
    segments: DataFrame, log: KeyedLog
) -> tuple[list[DataFrame], DataFrame]:
    """Return the per-track stamps from the two lower ranks, and the ``track`` of their inserts."""
    middle, bottom = log.keys[-2:]
    middle_changes = log.keyed_on(middle)
    bottom_changes = log.keyed_on(bottom)
    key_updates = middle_changes.filter(any_non_null(bottom)).select(
        *KEY_COLUMNS, "seq", bottom
    )

    middle_inserts = _inserted_row_intervals(middle, segments, log)
    segments = union_all([segments, middle_inserts])
    first_update = onward(F.min, "seq")
    last_update = up_to(F.max, value_with_seq(bottom))
    segments = log.timeline.as_of(
        segments, key_updates, KEY_COLUMNS, {"first_move": first_update}, at="since"
    )
    segments = log.timeline.as_of(
        segments, key_updates, KEY_COLUMNS, {"last_move": last_update}, at="until"
    )
    has_key_update = col("first_move") <= col("until")
    update_bounds = {
        name: when(has_key_update, col(name)) for name in ("first_move", "last_move")
    }
    segments = materialize(segments.withColumns(update_bounds), "moved-legs")
    updated_segments = segments.filter(col("first_move").isNotNull())

    bridges = _bridge_intervals(key_updates, updated_segments, log)
    intervals = materialize(
        union_all([_boundary_bottom_intervals(segments, log), bridges]), "stays"
    )
    bottom_inserts = _inserted_row_intervals(bottom, intervals, log)
    is_bridge = col("track").isNull()
    track_intervals = union_all([intervals.filter(~is_bridge), bottom_inserts])
    stamps = [
        log.supplied_during(
            segments.dropna(subset=KEY_COLUMNS), middle_changes, "track"
        ),
        log.supplied_during(track_intervals, bottom_changes, "track"),
        _bridged_stamps(intervals.filter(is_bridge), updated_segments, log),
    ]
    inserts = middle_inserts.unionByName(bottom_inserts)
    return stamps, inserts.select("track", col("since").alias("seq"))


def _inserted_row_intervals(key: str, intervals: DataFrame, log: KeyedLog) -> DataFrame:
    """Return the key intervals of rows inserted by changes on a lower-ranked key.

    These rows have no higher key, so their key value is permanent and later changes on it match.
    """
    unmatched = log.outside_stays(
        log.keyed_on(key).select(*KEY_COLUMNS, "seq"),
        intervals.dropna(subset=KEY_COLUMNS),
    )
    inserts = unmatched.groupBy(*KEY_COLUMNS).agg(F.min("seq").alias("since"))
    track = log.track(col("since"), {key: col("key_value")})
    return materialize(
        inserts.select(track, *KEY_COLUMNS, "since", lit(END).alias("until")), "inserts"
    )


def _boundary_bottom_intervals(segments: DataFrame, log: KeyedLog) -> DataFrame:
    """Return the non-bridge intervals of the bottom key: at most one at each end of a segment."""
    bottom = log.keys[-1]
    first_overwrite = when(col("assigned").isNotNull(), col("since")).otherwise(
        col("first_move")
    )
    windowed = log.timeline.scan(
        segments,
        ["track"],
        {
            "next_rewrite": after(F.min, first_overwrite),
            "track_end": onward(F.max, "until"),
        },
        at="since",
    )
    first_interval = struct(
        *log.as_key(bottom, col("assigned")),
        "since",
        coalesce("first_move", "next_rewrite", "track_end").alias("until"),
    )
    last_interval = struct(
        *log.as_key(bottom, col("last_move.value")),
        col("last_move.seq").alias("since"),
        coalesce("next_rewrite", "track_end").alias("until"),
    )
    return windowed.select(
        "track", inline(array(first_interval, last_interval))
    ).dropna(subset=KEY_COLUMNS)


def _bridge_intervals(
    key_updates: DataFrame, segments: DataFrame, log: KeyedLog
) -> DataFrame:
    """Return bottom-key intervals between consecutive key updates on a middle value (``via``).

    An interval is included only if a segment spans both updates.
    """
    bottom = log.keys[-1]
    intervals = log.timeline.scan(
        key_updates, KEY_COLUMNS, {"until": after(F.min, "seq")}
    )
    segment_bounds = segments.groupBy(*KEY_COLUMNS, col("first_move").alias("seq")).agg(
        F.max("until").alias("end")
    )
    intervals = log.timeline.as_of(
        intervals, segment_bounds, KEY_COLUMNS, {"held_until": up_to(F.max, "end")}
    )
    return intervals.filter(col("held_until") >= col("until")).select(
        col("key_value").alias("via"),
        *log.as_key(bottom, col(bottom)),
        col("seq").alias("since"),
        "until",
    )


def _bridged_stamps(
    bridges: DataFrame, segments: DataFrame, log: KeyedLog
) -> DataFrame:
    """Return each segment's latest stamps from the bridge intervals that it fully contains."""
    middle, bottom = log.keys[-2:]
    bridge_stamps = log.supplied_during(
        bridges, log.keyed_on(bottom), "via", "until"
    ).select(*log.as_key(middle, col("via")), col("until").alias("seq"), *log.columns)
    latest = {name: up_to(F.max, name) for name in log.columns}
    joined = log.timeline.as_of(
        segments, bridge_stamps, KEY_COLUMNS, latest, at="until"
    )
    return joined.select("track", *log.stamps_from(col("first_move")))
