"""Replay a bounded part of a change log against its reachable tracks, in order, in one task."""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc

_NEVER = -1


class _TrackGroup:
    """Tracks that have the same key values, and so match the same subsequent changes.

    ``stamps`` holds, per column, the index of the last change up to ``since`` that set it. When its
    keys are updated, a group is closed and points to its ``successor``.
    """

    __slots__ = ("keys", "since", "stamps", "successor")

    def __init__(self, keys: tuple, since: int, stamps: list[int]) -> None:
        self.keys = keys
        self.since = since
        self.stamps = stamps
        self.successor = None


class _TrackGroupIndex:
    """Index of active track groups by key value.

    Updates are buffered per key value, so only key updates iterate over the matching groups.
    """

    def __init__(self, columns: int) -> None:
        self._blank = [_NEVER] * columns
        self._holders: dict[tuple, set[_TrackGroup]] = defaultdict(set)
        self._supplied: dict[tuple, list[int]] = {}

    def add(self, keys: tuple, since: int) -> _TrackGroup:
        group = _TrackGroup(keys, since, self._blank)
        for key in enumerate(keys):
            self._holders[key].add(group)
        return group

    def apply(
        self, number: int, key_index: int, keys: tuple, supplied: tuple
    ) -> _TrackGroup | None:
        """Apply one change. If it matches no group, insert a new group and return it."""
        key = key_index, keys[key_index]
        previous = self._supplied.get(key, self._blank)
        self._supplied[key] = [
            number if is_set else last for is_set, last in zip(supplied, previous)
        ]
        if not self._holders[key]:
            return self.add(keys, number - 1)
        if keys.count(None) < len(keys) - 1:
            successors: dict[tuple, _TrackGroup] = {}
            for group in list(self._holders[key]):
                new_keys = tuple(
                    old if new is None else new for old, new in zip(group.keys, keys)
                )
                self._end(group)
                if new_keys not in successors:
                    successors[new_keys] = self.add(new_keys, number)
                group.successor = successors[new_keys]
        return None

    def final_stamps(self, group: _TrackGroup) -> list[int]:
        """Return the group's last change index per column. Call after applying all changes."""
        path = [group]
        while path[-1].successor:
            path.append(path[-1].successor)
        self._end(path[-1])
        for later, earlier in zip(path[::-1], path[-2::-1]):
            earlier.stamps, earlier.successor = (
                list(map(max, earlier.stamps, later.stamps)),
                None,
            )
        return group.stamps

    def _end(self, group: _TrackGroup) -> None:
        for key in enumerate(group.keys):
            self._holders[key].discard(group)
            stamp_pairs = zip(group.stamps, self._supplied.get(key, self._blank))
            group.stamps = [
                max(old, new) if new > group.since else old for old, new in stamp_pairs
            ]
        group.keys = ()


def replay(entries: pa.Table, keys: Sequence[str], columns: Sequence[str]) -> pa.Table:
    """Return the latest values written to each track, and the rows inserted by changes.

    An entry is a ``track``, or a change with ``seq``, ``key_name`` and ``columns``. The result has
    ``track`` (set for existing tracks) and ``seq`` (set for inserts), followed by ``columns``.
    """
    tracks = entries.filter(pc.field("seq").is_null())
    changes = entries.filter(pc.field("seq").is_valid()).sort_by("seq")
    group_index = _TrackGroupIndex(len(columns))
    stored_keys = zip(
        *(pc.struct_field(tracks["track"], key).to_pylist() for key in keys)
    )
    groups = [group_index.add(track_keys, _NEVER) for track_keys in stored_keys]
    insert_indices = []
    change_records = zip(
        map(list(keys).index, changes["key_name"].to_pylist()),
        zip(*(changes[key].to_pylist() for key in keys)),
        zip(*(changes[name].is_valid().to_pylist() for name in columns)),
    )
    for number, change in enumerate(change_records):
        if new_group := group_index.apply(number, *change):
            groups.append(new_group)
            insert_indices.append(number)

    rows = pa.concat_tables(
        [tracks, changes.take(pa.array(insert_indices, pa.int64()))]
    )
    result = rows.select(["track", "seq"])
    stamps = list(map(group_index.final_stamps, groups))
    for index, name in enumerate(columns):
        change_indices = [
            None if row[index] == _NEVER else row[index] for row in stamps
        ]
        result = result.append_column(
            name, changes[name].take(pa.array(change_indices, pa.int64()))
        )
    return result
