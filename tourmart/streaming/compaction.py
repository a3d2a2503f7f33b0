"""Compaction of a stream's output folders, at a cost proportional to the data it writes."""

from tourmart.sources.files import ClusterPath
from tourmart.sources.outputs import OutputFolder

MAX_FOLDERS = 24
# A table is fully rewritten once its ratio of retracted bytes to added bytes exceeds this.
_MAX_RETRACTED_RATIO = 0.25


def compact(output: OutputFolder, name: str, sort_key: str | None = None) -> None:
    """Compact a table that has too many folders.

    Merges the newest folders, or rewrites the whole table if too much of it is retracted.
    """
    path_groups = [output.paths(name), output.paths(name, retracted=True)]
    if max(map(len, path_groups)) <= MAX_FOLDERS:
        return
    added_sizes, retracted_sizes = (
        {p: ClusterPath(output.spark, p).size() for p in paths} for paths in path_groups
    )
    sort_keys = {name: sort_key} if sort_key else None
    if sum(retracted_sizes.values()) > _MAX_RETRACTED_RATIO * sum(added_sizes.values()):
        output.publish({name: output.read(name)}, sort_keys=sort_keys)
        return
    merge_groups = _select_folders_to_merge(added_sizes), _select_folders_to_merge(
        retracted_sizes
    )
    append, retract = (
        {name: output.read_paths(name, paths)} if paths else {}
        for paths in merge_groups
    )
    output.publish(
        append=append,
        retract=retract,
        retire=sum(merge_groups, []),
        sort_keys=sort_keys,
    )


def _select_folders_to_merge(sizes: dict[str, int]) -> list[str]:
    """Return the folders starting at the first one that is no larger than all later ones combined.

    This limits write amplification: a row is only rewritten into a folder about twice as large.
    """
    paths = list(sizes)
    remaining_bytes = sum(sizes.values())
    for index, path in enumerate(paths):
        remaining_bytes -= sizes[path]
        if sizes[path] <= remaining_bytes:
            return paths[index:]
    return []
