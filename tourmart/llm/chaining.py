"""Chain exact matches between two word sequences into aligned, possibly approximate passages."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np

from tourmart.llm.seeding import max_gap_words

# An exact match: its start in the text, its start in the source, and its length.
Match = tuple[int, int, int]
# Start and end in the text, start and end in the source, and the number of matching words.
Passage = tuple[int, int, int, int, int]

# Score penalty per word, in either sequence, between consecutive matches of a chain.
GAP_COST = 0.05
# Matches of at least this length are assumed not to be coincidental.
_RESUME_WORDS = 3
_COMPARISON_CHUNK_SIZE = 64
# The prefilter compares words by their low bits; a collision only costs an extra alignment.
_VOCABULARY_SIZE = 1 << 16


def find_diagonal_matches(
    starts: np.ndarray,
    source_starts: np.ndarray,
    runs: np.ndarray,
    source_runs: np.ndarray,
    seed_words: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one match per diagonal between runs of the same seed in the text and the source."""
    counts = runs + source_runs - 1
    pair_idx = np.repeat(np.arange(len(counts)), counts)
    shifts = np.arange(len(pair_idx)) - (np.cumsum(counts) - runs)[pair_idx]
    offsets = np.maximum(shifts, 0)
    source_offsets = np.maximum(-shifts, 0)
    seed_counts = np.minimum(
        runs[pair_idx] - offsets, source_runs[pair_idx] - source_offsets
    )
    lengths = seed_counts + np.broadcast_to(seed_words, len(counts))[pair_idx] - 1
    return starts[pair_idx] + offsets, source_starts[pair_idx] + source_offsets, lengths


def merge_overlapping_matches(
    starts: np.ndarray, source_starts: np.ndarray, lengths: np.ndarray
) -> list[Match]:
    """Merge overlapping or adjacent matches on the same diagonal."""
    diagonals = starts.astype(np.int64) - source_starts
    order = np.lexsort((starts, diagonals))
    # Offset each diagonal into a disjoint range so that one running maximum covers all of them.
    lows = ((diagonals << 32) + starts)[order]
    highs = np.maximum.accumulate(lows + lengths[order])
    group_starts = np.flatnonzero(np.append(True, lows[1:] > highs[:-1]))
    merged_lengths = (
        highs[np.append(group_starts[1:], len(lows)) - 1] - lows[group_starts]
    )
    indices = order[group_starts]
    return sorted(
        zip(
            starts[indices].tolist(),
            source_starts[indices].tolist(),
            merged_lengths.tolist(),
        )
    )


class _PrefixMaxTree:
    """A Fenwick tree for querying the maximum value stored at or before a position."""

    def __init__(self, places: Sequence[int]) -> None:
        self._places = sorted(set(places))
        self._best = [(0.0, -1)] * (len(self._places) + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        node = bisect_left(self._places, place) + 1
        while node < len(self._best) and self._best[node] < value:
            self._best[node] = value
            node += node & -node

    def up_to(self, place: int) -> tuple[float, int]:
        node = bisect_right(self._places, place)
        best = self._best[0]
        while node:
            if self._best[node] > best:
                best = self._best[node]
            node -= node & -node
        return best


def chain_matches(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Yield disjoint collinear chains from sorted matches, highest score first.

    A chain's score is its matched word count minus ``GAP_COST`` per gap word. The penalty splits
    into one term per gap endpoint, so finding the best predecessor is an O(log n) prefix-max query.
    """
    tree = _PrefixMaxTree(
        [source_start + length for _, source_start, length in matches]
    )
    pending = sorted(
        range(len(matches)), key=lambda i: matches[i][0] + matches[i][2], reverse=True
    )
    scores, predecessors = [], []
    for start, source_start, length in matches:
        while pending and matches[pending[-1]][0] + matches[pending[-1]][2] <= start:
            prev_idx = pending.pop()
            prev_start, prev_source_start, prev_length = matches[prev_idx]
            gap_offset = GAP_COST * (prev_start + prev_source_start + 2 * prev_length)
            tree.put(
                prev_source_start + prev_length,
                (scores[prev_idx] + gap_offset, prev_idx),
            )
        best_score, predecessor = tree.up_to(source_start)
        gain = best_score - GAP_COST * (start + source_start)
        scores.append(length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)

    visited = {-1}
    for idx in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while idx not in visited:
            visited.add(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def may_align(
    words: np.ndarray, source: np.ndarray, min_words: int, min_identity: float
) -> bool:
    """Return whether both texts have a window that could form a passage, ignoring word order."""
    return _has_candidate_window(
        source, words, min_words * min_identity, min_identity
    ) and _has_candidate_window(words, source, min_words, min_identity)


def _has_candidate_window(
    words: np.ndarray, other: np.ndarray, length: float, share: float
) -> bool:
    """Return whether a window of at least ``length`` words overlaps enough with ``other``.

    Its first word, last word and at least a fraction ``share`` of its words must be in ``other``.
    """
    in_other = np.zeros(_VOCABULARY_SIZE, bool)
    in_other[other & (_VOCABULARY_SIZE - 1)] = True
    positions = np.flatnonzero(in_other[words & (_VOCABULARY_SIZE - 1)])
    scores = np.arange(len(positions)) - share * positions
    starts = np.searchsorted(positions, positions + 1 - int(length), "right")
    prefix_min = np.minimum.accumulate(np.concatenate(([np.inf], scores)))[starts]
    return bool((scores - prefix_min >= share - 1 - 1e-6).any())


def align(
    words: Sequence[int],
    source: Sequence[int],
    matches: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> list[Passage]:
    """Chain matches into aligned passages that span at least ``min_words`` words of the text.

    Each chain is extended at both ends and through its gaps, then split where the sequences
    diverge. Every passage has at least ``min_identity`` of its words matching on each side. A match
    within a run of ``min_words`` identical words is always covered by the result.
    """
    max_gap = max_gap_words(min_words, min_identity)

    def exceeds_max_shift(left: Match, right: Match) -> bool:
        return abs(right[0] - left[0] - right[1] + left[1]) > max_gap

    def exceeds_max_gap(left: Match, right: Match) -> bool:
        return max(right[0] - left[0], right[1] - left[1]) - left[2] > max_gap

    verified = set()
    for pos, source_pos, length in matches:
        if (
            pos + length <= len(words)
            and words[pos : pos + length] == source[source_pos : source_pos + length]
        ):
            forward = length + _common_prefix_length(
                words, source, pos + length, source_pos + length
            )
            backward = _common_prefix_length(
                words[:pos][::-1], source[:source_pos][::-1], 0, 0
            )
            verified.add((pos - backward, source_pos - backward, backward + forward))
    passages = []
    covered = bytearray(len(words))
    cache = {}
    for chain in (
        part
        for full_chain in chain_matches(sorted(verified))
        for part in _split_at_gaps(full_chain, exceeds_max_shift)
    ):
        if all(covered.find(0, pos, pos + length) < 0 for pos, _, length in chain):
            continue
        for segment in _split_at_gaps(
            _complete_chain(words, source, chain, max_gap, cache), exceeds_max_gap
        ):
            for passage in _extract_passages(segment, min_words, min_identity):
                start, end = passage[:2]
                if covered.find(0, start, end) >= 0:
                    covered[start:end] = b"\1" * (end - start)
                    passages.append(passage)
    return sorted(passages)


def _split_at_gaps(
    matches: Iterable[Match], should_split: Callable[[Match, Match], bool]
) -> list[list[Match]]:
    parts = []
    for match in matches:
        if not parts or should_split(parts[-1][-1], match):
            parts.append([])
        parts[-1].append(match)
    return parts


def _common_prefix_length(
    words: Sequence[int], source: Sequence[int], at: int, to: int
) -> int:
    """Return the length of the common prefix of ``words[at:]`` and ``source[to:]``."""
    max_length = min(len(words) - at, len(source) - to)
    n = 0
    chunk_size = _COMPARISON_CHUNK_SIZE
    if max_length <= 0 or words[at] != source[to]:
        return 0
    while chunk_size > 1:
        end = n + chunk_size
        may_match = end <= max_length and words[at + end - 1] == source[to + end - 1]
        if may_match and words[at + n : at + end] == source[to + n : to + end]:
            n = end
        else:
            chunk_size //= 8
    while n < max_length and words[at + n] == source[to + n]:
        n += 1
    return n


def _complete_chain(
    words: Sequence[int],
    source: Sequence[int],
    chain: list[Match],
    step: int,
    cache: dict,
) -> Iterator[Match]:
    """Yield the chain's matches and those found before, between and after them, in order."""
    low = source_low = 0
    limits = [*chain[1:], (len(words), len(source), 0)]
    for (pos, source_pos, length), (high, source_high, _) in zip(chain, limits):
        backward = _extend_alignment(
            words[low:pos][::-1], source[source_low:source_pos][::-1], step, cache
        )
        extended = [
            (pos - offset - n, source_pos - source_offset - n, n)
            for offset, source_offset, n in backward
        ][::-1]
        extended.append((pos, source_pos, length))
        pos, source_pos = pos + length, source_pos + length
        forward = _extend_alignment(
            words[pos:high], source[source_pos:source_high], step, cache
        )
        extended += [
            (pos + offset, source_pos + source_offset, n)
            for offset, source_offset, n in forward
        ]
        yield from extended
        pos, source_pos, length = extended[-1]
        low = pos + length
        source_low = source_pos + length


def _extend_alignment(
    words: Sequence[int], source: Sequence[int], step: int, cache: dict
) -> Iterator[Match]:
    """Align two sequences from their starts until no new match is found within ``step`` edits."""
    pos = source_pos = 0
    while path := _resume_cached(words, source, pos, source_pos, step, cache):
        yield from path
        pos, source_pos, length = path[-1]
        pos = pos + length
        source_pos = source_pos + length


def _resume_cached(
    words: Sequence[int],
    source: Sequence[int],
    at: int,
    to: int,
    step: int,
    cache: dict,
) -> tuple[Match, ...]:
    """Call ``_resume``, caching failed searches because all diagonals of two runs repeat them."""
    if set(words[at : at + step + 1]).isdisjoint(source[to : to + step + 1]):
        return ()
    lookahead = _RESUME_WORDS * (step + 1)
    cache_key = (
        at,
        to,
        tuple(words[at : at + lookahead]),
        tuple(source[to : to + lookahead]),
    )
    if cache_key in cache:
        return cache[cache_key]
    path = _resume(words, source, at, to, step)
    if not path or path[-1][2] < _RESUME_WORDS:
        cache[cache_key] = path
    return path


def _resume(
    words: Sequence[int], source: Sequence[int], at: int, to: int, step: int
) -> tuple[Match, ...]:
    """Return the matches on the minimum-edit path to a match of at least ``_RESUME_WORDS`` words.

    Fall back to the best path that has no more edits than matching words. Only the
    furthest-reaching path is kept for each diagonal (Ukkonen, 1985).
    """
    frontier, best = {to - at: (at, 0, ())}, (0, ())
    size, source_size = len(words), len(source)
    for edits in range(step + 1):
        next_frontier, resumed = {}, []
        for diagonal, (start, matched, path) in frontier.items():
            if start >= size or start + diagonal >= source_size:
                continue
            if words[start] == source[start + diagonal]:
                length = _common_prefix_length(words, source, start, start + diagonal)
                path = *path, (start, start + diagonal, length)
                start, matched = start + length, matched + length
                best = max(best, (matched - edits, path))
                if length >= _RESUME_WORDS:
                    resumed.append((matched, path))
            next_pos = start + 1
            for next_diagonal, end in (
                (diagonal, next_pos),
                (diagonal - 1, next_pos),
                (diagonal + 1, start),
            ):
                existing = next_frontier.get(next_diagonal)
                if (
                    existing is None
                    or end > existing[0]
                    or (end == existing[0] and matched > existing[1])
                ):
                    next_frontier[next_diagonal] = end, matched, path
        if resumed:
            return max(resumed)[1]
        frontier = next_frontier
    return best[1]


def _extract_passages(
    matches: list[Match], min_words: int, min_identity: float
) -> Iterator[Passage]:
    """Yield the maximal runs of matches that meet the length and identity thresholds."""
    prefix_sums = [0, *accumulate(length for *_, length in matches)]
    last_emitted = -1
    for first, (start, source_start, _) in enumerate(matches):
        for last in range(len(matches) - 1, max(last_emitted, first - 1), -1):
            pos, source_pos, length = matches[last]
            if pos + length - start < min_words:
                break
            matched = prefix_sums[last + 1] - prefix_sums[first]
            if (
                matched / (max(pos - start, source_pos - source_start) + length)
                >= min_identity
            ):
                yield start, pos + length, source_start, source_pos + length, matched
                last_emitted = last
                break
