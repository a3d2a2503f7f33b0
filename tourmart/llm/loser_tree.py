"""K-way merge of sorted runs using a loser tree (Knuth, volume 3, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs in ascending order. The merge is stable: ties go to the earlier run.

    Each internal node stores the run that lost there, so replacing the winner takes one comparison
    per level. Only the head of each run is held in memory. Items must not be None.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)
    if not num_runs:
        return

    def precedes(left: int, right: int) -> bool:
        if heads[left] is None or heads[right] is None:
            return heads[right] is None
        return (
            not heads[right] < heads[left]
            if left < right
            else heads[left] < heads[right]
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
