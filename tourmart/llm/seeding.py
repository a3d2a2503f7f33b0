"""Seed (word k-mer) selection and filtering for near-duplicate passage detection.

An edit changes at most k seeds, so a window with few edits shares a guaranteed minimum number of
seeds with its source. The functions take one list of seeds per document, sorted by position ``at``.
"""

from math import ceil, floor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tourmart.llm.batches import (
    group_values_by_row,
    pack_lists,
    to_struct_array,
    find_run_starts,
    unpack_lists,
)
from tourmart.llm.words import GOLDEN_GAMMA, mix64

MAX_SEED_WORDS = 8
WORD_DTYPE = np.dtype(np.int32)
# Shorter hashes shuffle faster. A collision only adds a false positive, which alignment rejects.
SEED_HASH_BITS = 40
SEED_MASK = (1 << SEED_HASH_BITS) - 1
# Size, in 64-bit integers, of the bitmap that the seeds around a position are hashed into.
BITMAP_LONGS = 16
_BITMAP_BITS = 64 * BITMAP_LONGS
_BITMAP_BATCH_SIZE = 1024
_KEY_BITS = 48
# Lower bound on the alignment gap limit, which is otherwise the shortest passage's edit budget.
_MIN_STEP = 8
# A run whose cluster exceeds this many word transitions is matched with every run of the same word.
_CLUSTER_CHANGES = 64
# An exit key packs a 32-bit word hash, one bit for the side of the run, and one of these flags.
_FIRM, _PASSABLE = 1 << 33, 1 << 34
_EXIT_BITS = 35


class SeedingParams(NamedTuple):
    """Seed filter thresholds: a window and its source share ``needed`` seeds of ``words`` words.

    The seeds start within ``width`` positions in the text and ``source_width`` in the source.
    """

    words: int
    needed: int
    width: int
    source_width: int


def allowed_edits(min_words: int, min_identity: float) -> int:
    return floor(min_words * (1 - min_identity) + 1e-9)


def max_gap_words(min_words: int, min_identity: float) -> int:
    """Return the maximum gap, in words of either text, between two matching words of a passage."""
    return max(_MIN_STEP, allowed_edits(min_words, min_identity))


def choose_seeding_params(min_words: int, min_identity: float) -> SeedingParams:
    """Choose the longest seed length that leaves at least ``min_words / 3`` seeds after edits.

    Requiring that many shared seeds keeps common phrases below the match threshold.
    """
    edits = allowed_edits(min_words, min_identity)
    intact_counts = {
        k: min_words - k + 1 - k * edits for k in range(1, MAX_SEED_WORDS + 1)
    }
    seed_words = max(
        (k for k in intact_counts if 3 * intact_counts[k] >= min_words), default=1
    )
    max_source_words = ceil(min_words / min_identity)
    return SeedingParams(
        seed_words,
        intact_counts[seed_words],
        min_words - seed_words + 1,
        max_source_words - seed_words + 1,
    )


def compute_seed_hashes(
    words: np.ndarray, starts: np.ndarray, seed_words: int
) -> np.ndarray:
    """Combine word hashes into a seed hash for each position in ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(seed_words):
        hashes *= GOLDEN_GAMMA
        hashes += words[offset:].take(starts).view(np.uint32)
    return mix64(hashes).view(np.int64) & SEED_MASK


def encode_marks(seeds: pa.ListArray, values: np.ndarray | int = 1) -> pa.BinaryArray:
    """Encode one byte per position up to a document's last seed: the seed's value, or 0 if none."""
    flat, doc_idx, _ = _flatten_with_global_positions(seeds)
    positions = flat.field("at").to_numpy()
    lengths = np.zeros(len(seeds), np.int64)
    last_idx = np.flatnonzero(np.diff(doc_idx, append=-1))
    lengths[doc_idx[last_idx]] = positions[last_idx] + 1
    offsets = np.append(0, np.cumsum(lengths))
    marks = np.zeros(offsets[-1], np.uint8)
    marks[offsets[doc_idx] + positions] = values
    return pack_lists(marks, offsets)


def encode_traced_marks(doc_ids: np.ndarray, seeds: pa.ListArray) -> pa.BinaryArray:
    """Encode log2 of ``holders`` per seed, with the low bit set if an earlier document has it."""
    flat, doc_idx, _ = _flatten_with_global_positions(seeds)
    log_counts = np.log2(flat.field("holders").to_numpy()).astype(np.uint8)
    return encode_marks(
        seeds,
        (log_counts << 1) | (flat.field("source_id").to_numpy() < doc_ids[doc_idx]),
    )


def extract_marked_seeds(
    seed_words: int, marks: pa.BinaryArray, words: pa.BinaryArray
) -> pa.ListArray:
    """Return the seeds at the marked positions of the packed words, each with its ``mark``."""
    marks = unpack_lists(marks, np.dtype(np.uint8))
    words = unpack_lists(words, WORD_DTYPE)
    values = marks.values.to_numpy()
    mark_offsets = marks.offsets.to_numpy()
    marked_idx = np.flatnonzero(values != 0)
    offsets = np.searchsorted(marked_idx, mark_offsets)
    positions = marked_idx - np.repeat(mark_offsets[:-1], np.diff(offsets))
    starts = positions + np.repeat(words.offsets.to_numpy()[:-1], np.diff(offsets))
    hashes = compute_seed_hashes(words.values.to_numpy(), starts, seed_words)
    return pa.ListArray.from_arrays(
        offsets, to_struct_array(at=positions, seed=hashes, mark=values[marked_idx])
    )


def filter_dense_seeds(params: SeedingParams, seeds: pa.ListArray) -> pa.ListArray:
    """Keep the seeds with enough neighbours to be part of a passage or its source."""
    flat, doc_idx, positions = _flatten_with_global_positions(seeds)
    dense_mask = _is_dense(positions, params.needed, params.source_width)
    return group_values_by_row(flat.filter(dense_mask), doc_idx[dense_mask], len(seeds))


def find_first_matches(
    params: SeedingParams, doc_ids: np.ndarray, seeds: pa.ListArray
) -> pa.ListArray:
    """Return earlier documents in which enough seeds first occur, each with its ``matches``."""
    flat, doc_idx, _ = _flatten_with_global_positions(seeds)
    pos, source_ids, source_pos = (
        flat.field(name).to_numpy() for name in ("at", "source_id", "source_at")
    )
    order = np.flatnonzero(source_ids < doc_ids[doc_idx])
    order = order[np.lexsort((source_ids[order], doc_idx[order]))]
    doc_idx = doc_idx[order]
    source_ids = source_ids[order]
    pos = pos[order]
    source_pos = source_pos[order]
    pair_starts = find_run_starts(doc_idx, source_ids)
    starts = find_run_starts(
        doc_idx, source_ids, pos - source_pos, pos - np.arange(len(pos))
    )
    word_counts = np.diff(starts, append=len(pos)) + params.words - 1
    ones = np.ones_like(starts)
    matches = to_struct_array(
        at=pos[starts],
        source_at=source_pos[starts],
        run=ones,
        source_run=ones,
        words=word_counts,
    )
    matches = pa.ListArray.from_arrays(
        np.searchsorted(starts, np.append(pair_starts, len(pos))), matches
    )
    has_enough_seeds = np.diff(pair_starts, append=len(pos)) >= params.needed
    pairs = to_struct_array(source_id=source_ids[pair_starts], matches=matches).filter(
        has_enough_seeds
    )
    return group_values_by_row(
        pairs, doc_idx[pair_starts[has_enough_seeds]], len(seeds)
    )


def find_word_runs(
    params: SeedingParams, max_gap: int, words: pa.ListArray
) -> pa.ListArray:
    """Find runs of one repeated word that are at least a seed long, along with their ``exits``.

    A run's cluster is the region an alignment can reach by matching only that word. It spans
    ``extent`` words and contains the word ``repeats`` times; ``repeats`` is 0 if the cluster
    extends past the scan limit.

    An exit is a different word through which an alignment can leave the run. To match it, both
    runs' clusters must have it on the same side. An exit is flagged ``_FIRM`` if it is close or
    frequent enough to offset the edits needed to reach it, and ``_PASSABLE`` if a single match lets
    the alignment skip its repeats. The two exits must have a flag in common.
    """
    hashes, offsets = words.flatten().to_numpy(), words.offsets.to_numpy()
    offsets = offsets - offsets[0]
    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1:-1] = hashes[1:] != hashes[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    lengths = np.diff(run_offsets)
    run_idx = np.flatnonzero(lengths >= max(params.words, 2))
    starts = run_offsets[run_idx]
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    first_runs, end_runs = (
        np.searchsorted(run_offsets, offsets[idx]) for idx in (doc_idx, doc_idx + 1)
    )

    repeats = lengths[run_idx]
    extent = lengths[run_idx]
    is_complete = np.ones(len(run_idx), bool)
    exit_candidates = []
    for side, step in enumerate((-1, 1)):
        active, (skipped, score) = np.arange(len(run_idx)), np.zeros(
            (2, len(run_idx)), np.int64
        )
        for distance in range(1, max(_CLUSTER_CHANGES, 2 * max_gap)):
            neighbours = run_idx[active] + step * distance
            in_range = (
                (neighbours >= first_runs[active])
                & (neighbours < end_runs[active])
                & (skipped[active] <= max_gap + 1)
            )
            active = active[in_range]
            neighbours = neighbours[in_range]
            word = hashes[run_offsets[neighbours]].astype(np.int64)
            length = lengths[neighbours]
            is_match = word == hashes[starts[active]]
            keys = (active << _EXIT_BITS) | (side << 32) | (word & 0xFFFFFFFF)
            exit_candidates.append(
                np.stack([keys, length, score[active]])[:, ~is_match]
            )
            if not len(active):
                break
            repeats[active] += is_match * length
            extent[active] += is_match * (skipped[active] + length)
            skipped[active] = np.where(is_match, 0, skipped[active] + length)
            score[active] = np.where(
                is_match, (score[active] + length).clip(0), score[active] - length
            )
        is_complete[active] = False

    keys, length, score = np.hstack(exit_candidates)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_firm = (score >= -1) | (length > 1) | (counts[inverse] > 1)
    keys = np.union1d(
        keys[is_firm] | _FIRM, keys[length <= 2 * max_gap + 1] | _PASSABLE
    )
    rows = to_struct_array(
        at=starts - offsets[doc_idx],
        length=lengths[run_idx],
        repeats=repeats * is_complete,
        extent=extent,
        exits=group_values_by_row(
            keys & ((1 << _EXIT_BITS) - 1), keys >> _EXIT_BITS, len(run_idx)
        ),
    )
    return group_values_by_row(rows, doc_idx, len(words))


def probes(
    params: SeedingParams,
    seeds: pa.ListArray,
    runs: pa.ListArray,
    passages: pa.ListArray,
) -> pa.ListArray:
    """Select rare seeds to look up, at least one per near duplicate with a seed outside ``passages``.

    Only seeds that occur in an earlier document are considered. They are pruned, most frequent
    first, as long as the pruned seeds alone cannot meet a window's match threshold.

    A source must share ``needed`` bits of a probe's ``bitmap``; sharing ``ample`` bits also
    satisfies the preceding probe, ``before``. Identical seeds at consecutive positions collapse
    into one probe, with the run length in ``run``.
    """
    flat, doc_idx, _ = _flatten_with_global_positions(seeds)
    duplicate_idx = np.flatnonzero(flat.field("mark").to_numpy() & 1)
    seeds = group_values_by_row(
        flat.take(duplicate_idx), doc_idx[duplicate_idx], len(seeds)
    )
    flat, doc_idx, positions = _flatten_with_global_positions(seeds)
    word_positions = positions[:, None] + np.arange(params.words)
    n_started, n_ended = (
        np.searchsorted(
            np.sort(_flatten_with_global_positions(passages, field)[2]),
            word_positions,
            "right",
        )
        for field in ("first_word", "end_word")
    )
    is_pruned = (n_started > n_ended).all(axis=1)
    log_counts = flat.field("mark").to_numpy() >> 1
    for log_count in np.unique(log_counts[~is_pruned])[::-1]:
        candidates = np.flatnonzero(is_pruned | (log_counts == log_count))
        is_pruned[candidates] |= ~_is_dense(
            positions[candidates], params.needed, params.width
        )

    flat, doc_idx, run_lengths = _collapse_seed_runs(
        flat.filter(~is_pruned), doc_idx[~is_pruned]
    )
    centres = (doc_idx << 32) + flat.field("at").to_numpy()
    fields, collisions = _compute_seed_features(
        params, seeds, runs, centres, params.width
    )
    prev_seeds, added_bits = _find_predecessors(flat, centres, fields)
    min_bits = params.needed - collisions
    min_bits_for_prev = np.roll(min_bits, 1) + added_bits
    rows = _add_seed_fields(
        flat,
        **fields,
        run=run_lengths,
        before=prev_seeds,
        needed=min_bits,
        ample=min_bits_for_prev
    )
    return group_values_by_row(rows, doc_idx, len(seeds))


def hash_seed_contexts(
    params: SeedingParams,
    selected: pa.ListArray,
    seeds: pa.ListArray,
    words: pa.ListArray,
) -> pa.ListArray:
    """Hash each ``selected`` seed, or run of identical seeds, with its surrounding words."""
    flat, doc_idx, run_lengths = _select_seeds(selected, seeds)
    positions = flat.field("at").to_numpy()
    context = _hash_contexts(
        words, doc_idx, positions, run_lengths + params.words - 1, params.source_width
    )
    return group_values_by_row(
        to_struct_array(at=positions, context=context), doc_idx, len(selected)
    )


def build_neighbourhood_bitmaps(
    params: SeedingParams,
    selected: pa.ListArray,
    retained: pa.ListArray,
    seeds: pa.ListArray,
    runs: pa.ListArray,
) -> pa.ListArray:
    """Return the ``selected`` seeds at ``retained`` positions with a ``bitmap`` of nearby seeds.

    Identical seeds at consecutive positions collapse into one entry, with the run length in ``run``.
    """
    flat, doc_idx, run_lengths = _select_seeds(selected, seeds)
    centres = (doc_idx << 32) + flat.field("at").to_numpy()
    indices = np.searchsorted(centres, _flatten_with_global_positions(retained)[2])
    flat = flat.take(indices)
    doc_idx = doc_idx[indices]
    run_lengths = run_lengths[indices]
    centres = centres[indices]
    fields, _ = _compute_seed_features(
        params, seeds, runs, centres, params.source_width
    )
    prev_seeds, added_bits = _find_predecessors(flat, centres, fields)
    rows = _add_seed_fields(
        flat,
        **fields,
        run=run_lengths,
        before=prev_seeds,
        gained=added_bits,
        home=flat.field("home")
    )
    return group_values_by_row(rows, doc_idx, len(selected))


def _select_seeds(
    selected: pa.ListArray, seeds: pa.ListArray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Take the seed at each selected ``index``, attach its ``home`` and collapse runs."""
    doc_idx, (index, home) = _parent_indices(selected), selected.flatten().flatten()
    positions, hashes, marks = seeds.values.take(
        seeds.offsets.to_numpy()[doc_idx] + index
    ).flatten()
    return _collapse_seed_runs(
        to_struct_array(at=positions, seed=hashes, mark=marks, home=home), doc_idx
    )


def _find_predecessors(
    seeds: pa.StructArray,
    positions: np.ndarray,
    fields: dict[str, np.ndarray | pa.Array],
) -> tuple[pa.Array, np.ndarray]:
    """Return each seed's predecessor and the number of bitmap bits newly set relative to it.

    The predecessor is the seed listed one position earlier. It is null if there is none, or if
    either seed is in a repeated-word run.
    """
    outside_run = fields["length"] == 0
    has_predecessor = (
        (positions == np.roll(positions, 1) + 1) & outside_run & np.roll(outside_run, 1)
    )
    bitmaps = (
        fields["bitmap"].flatten().to_numpy().view(np.uint64).reshape(-1, BITMAP_LONGS)
    )
    added_bits = np.bitwise_count(bitmaps & ~np.roll(bitmaps, 1, axis=0)).sum(
        axis=1, dtype=np.int64
    )
    return (
        pa.array(np.roll(seeds.field("seed").to_numpy(), 1), mask=~has_predecessor),
        added_bits,
    )


def _collapse_seed_runs(
    seeds: pa.StructArray, doc_idx: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Run-length encode identical consecutive seeds as (first seed, document index, run length)."""
    positions = seeds.field("at").to_numpy()
    starts = find_run_starts(
        doc_idx, seeds.field("seed").to_numpy(), positions - np.arange(len(positions))
    )
    return seeds.take(starts), doc_idx[starts], np.diff(starts, append=len(positions))


def _hash_contexts(
    words: pa.ListArray,
    doc_idx: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compute a polynomial hash of each word range plus ``width`` words on either side."""
    offsets = words.offsets.to_numpy()
    hashes = words.values.to_numpy().astype(np.uint64)
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))
    prefix_sums = np.append(np.uint64(0), np.cumsum(mix64(hashes) * powers))
    starts = offsets[doc_idx] + positions
    left_widths = np.minimum(positions, width)
    lows = starts - left_widths
    highs = np.minimum(starts + lengths + width, offsets[doc_idx + 1])
    # Divide each sum by the power at its start so the hash is independent of batch and offset.
    inverses = powers[::-1][lows] * np.uint64(
        pow(int(GOLDEN_GAMMA), -len(hashes) - 1, 1 << 64)
    )
    content_hashes = mix64((prefix_sums[highs] - prefix_sums[lows]) * inverses).view(
        np.int64
    )
    return content_hashes ^ ((lengths << 32) + left_widths)


def _compute_seed_features(
    params: SeedingParams,
    seeds: pa.ListArray,
    runs: pa.ListArray,
    centres: np.ndarray,
    width: int,
) -> tuple[dict[str, np.ndarray | pa.Array], np.ndarray]:
    """Return each centre's word-run fields (zeros outside a run), ``bitmap`` and collision count.

    All seeds in a run share one bitmap, built from the seeds within ``width`` of any of them.
    """
    flat, _, starts = _flatten_with_global_positions(runs)
    run_idx = np.searchsorted(starts, centres, "right")
    starts = np.append(0, starts)
    lengths = np.append(0, flat.field("length").to_numpy())
    run_idx[centres + params.words > (starts + lengths)[run_idx]] = 0
    lows = np.where(run_idx, starts[run_idx], centres)
    highs = np.where(run_idx, lows + lengths[run_idx] - params.words, centres)
    lows, first_idx, inverse = np.unique(lows, return_index=True, return_inverse=True)
    bitmaps, collisions = _build_bitmaps(
        seeds, lows - width, highs[first_idx] + width, params.needed
    )
    names = "length", "repeats", "extent"
    fields = {
        name: np.append(0, flat.field(name).to_numpy())[run_idx] for name in names
    }
    exits = flat.field("exits").take(pa.array(run_idx - 1, mask=run_idx == 0))
    return (
        fields | {"exits": exits, "bitmap": bitmaps.take(inverse)},
        collisions[inverse],
    )


def _build_bitmaps(
    seeds: pa.ListArray, lows: np.ndarray, highs: np.ndarray, min_seeds: int
) -> tuple[pa.Array, np.ndarray]:
    """Build a bitmap of the seeds strictly between each pair of bounds, and count bit collisions.

    Each repeat of a seed sets a different bit, so it only counts if the other side repeats it too.
    Repeats beyond ``min_seeds`` cannot affect the result and are dropped.
    """
    flat, _, positions = _flatten_with_global_positions(seeds)
    starts = np.searchsorted(positions, lows, "right")
    counts = np.searchsorted(positions, highs) - starts
    hashes = flat.field("seed").to_numpy()
    bitmaps = np.zeros((len(lows), BITMAP_LONGS), "<u8")
    n_inserted = np.zeros_like(counts)
    for batch_start in range(0, len(lows), _BITMAP_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _BITMAP_BATCH_SIZE)
        rows = np.repeat(np.arange(len(counts[batch])), counts[batch])
        index = np.arange(len(rows))
        seed_idx = (
            index + (starts[batch] + counts[batch] - np.cumsum(counts[batch]))[rows]
        )
        keys = np.sort(
            (rows << _KEY_BITS) | (hashes[seed_idx] & ((1 << _KEY_BITS) - 1))
        )
        repeats = index - np.maximum.accumulate(
            index * (np.diff(keys, prepend=-1) != 0)
        )
        rows, keys, repeats = (
            values[repeats < min_seeds] for values in (rows, keys, repeats)
        )
        bits = np.zeros((len(counts[batch]), _BITMAP_BITS), bool)
        bits[
            rows, (keys + repeats * (keys // _BITMAP_BITS | 1)) & (_BITMAP_BITS - 1)
        ] = True
        bitmaps[batch] = np.packbits(bits, axis=1, bitorder="little").view("<u8")
        n_inserted[batch] = np.bincount(rows, minlength=len(bits))
    collisions = n_inserted - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    offsets = np.arange(len(lows) + 1) * BITMAP_LONGS
    return pa.ListArray.from_arrays(offsets, bitmaps.ravel().view(np.int64)), collisions


def _add_seed_fields(
    seeds: pa.StructArray, **fields: np.ndarray | pa.Array
) -> pa.StructArray:
    """Return the seeds with ``fields`` and an upper bound on ``holders`` decoded from each mark."""
    max_occurrences = (2 << (seeds.field("mark").to_numpy().astype(np.int64) >> 1)) - 1
    return to_struct_array(
        at=seeds.field("at"),
        seed=seeds.field("seed"),
        holders=max_occurrences,
        **fields
    )


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def _flatten_with_global_positions(
    lists: pa.ListArray, position_field: str = "at"
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the flattened entries, their document indices and their global positions.

    A global position has the document index in its high bits, which keeps documents far apart.
    """
    flat = lists.flatten()
    doc_idx = _parent_indices(lists)
    return flat, doc_idx, (doc_idx << 32) + flat.field(position_field).to_numpy()


def _is_dense(positions: np.ndarray, min_seeds: int, width: int) -> np.ndarray:
    """Return whether each sorted position is in a window of ``width`` with ``min_seeds`` or more."""
    window_ends = positions[min_seeds - 1 :]
    start_idx = np.flatnonzero(window_ends - positions[: len(window_ends)] < width)
    n_started, n_ended = (
        np.bincount(idx, minlength=len(positions) + 1)
        for idx in (start_idx, start_idx + min_seeds)
    )
    return np.cumsum(n_started - n_ended)[:-1] > 0
