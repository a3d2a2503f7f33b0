"""Find seeds that occur more than once in a corpus, without exploding it to one row per word.

Seeds are hash-partitioned into buckets. Each sender (a batch of documents) sends one compressed
payload to each bucket, which replies with the locations of the shared seeds. This keeps the
shuffle size per seed close to the size of its hash.

Seed arrays have one column per seed, with rows for document id, position, hash and any metadata.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tourmart.llm.batches import (
    apply_arrow_udf,
    limit_arrow_batch_size,
    pack_lists,
    to_struct_array,
    find_run_starts,
    iter_batch_slices,
    unpack_lists,
)
from tourmart.llm.seeding import (
    SEED_HASH_BITS,
    SEED_MASK,
    WORD_DTYPE,
    extract_marked_seeds,
    compute_seed_hashes,
)
from tourmart.llm.words import WHITESPACE_LOWERCASE_TABLE, TokenizedTexts, mix64
from tourmart.operators.reshape import union_all
from tourmart.operators.sizing import shuffle_partitions
from tourmart.sources.scratch import materialize

# Approximate number of seeds held in memory per sender or bucket.
SEED_BATCH_SIZE = 500_000
# The full set of seeds is larger than the texts, so it is shuffled in multiple passes.
_NUM_PASSES = 4

DescribeFn = Callable[[np.ndarray, pa.ListArray], list[pa.Array]]


def find_shared_seeds(
    docs: DataFrame,
    seed_words: int,
    at_once: int = SEED_BATCH_SIZE,
    describe: DescribeFn = lambda _, seeds: [seeds],
    columns: str = "seeds array<struct<at:int>>",
) -> DataFrame:
    """Return each document's ``seeds`` that occur at least twice in the corpus, sorted by ``at``.

    ``docs`` must have either ``text``, or packed ``words`` and their count ``n_words``. Documents
    without shared seeds are omitted. Pass ``describe`` to compute other output ``columns`` from the
    document ids and seed lists before they are converted to rows.
    """
    if "words" not in docs.columns:
        docs = docs.select(
            "doc_id",
            apply_arrow_udf(_hash_and_pack_words, "binary", "text").alias("words"),
        )
        docs = docs.withColumn(
            "n_words", (length("words") / WORD_DTYPE.itemsize).cast("int")
        )
    n_batches = (docs.agg(F.sum("n_words")).first()[0] or 0) // at_once + 1
    n_passes = min(_NUM_PASSES, n_batches)
    replies = []
    for pass_idx in range(n_passes):
        extract_seeds = partial(_seeds_from_words, seed_words, pass_idx, n_passes)
        bucketed_df = _send_to_buckets(
            docs, ["words"], extract_seeds, -(-n_batches // n_passes), at_once
        )
        replies.append(
            materialize(
                _build_replies(bucketed_df, partial(_places, n_batches)),
                "shared-places",
            )
        )
    return _receive_replies(union_all(replies), describe, columns)


def trace_seed_sources(
    seeds_df: DataFrame,
    describe: DescribeFn,
    columns: str,
    at_once: int = SEED_BATCH_SIZE,
    seed_words: int | None = None,
) -> DataFrame:
    """Trace shared ``seeds`` to their sources and compute per-document ``columns`` from them.

    ``describe`` receives the document ids and seed lists. Each seed has its first occurrence in
    ``seeds_df`` (``source_id`` and ``source_at``) and its total occurrence count (``holders``).

    If ``seed_words`` is set, each input list is encoded as ``n_seeds`` ``marks`` over the packed
    ``words``. Hashes can then be recomputed from positions, so they are not returned.
    """
    has_seed_lists = seed_words is None
    if has_seed_lists:
        size_col = size("seeds.at")
        input_cols = ["seeds"]
        extract_seeds = _seeds_from_lists
    else:
        size_col = "n_seeds"
        input_cols = ["marks", "words"]
        extract_seeds = partial(_seeds_from_marks, seed_words)
    n_seeds = seeds_df.agg(F.sum(size_col)).first()[0] or 0
    bucketed_df = _send_to_buckets(
        seeds_df, input_cols, extract_seeds, n_seeds // at_once + 1, at_once
    )
    return _receive_replies(
        _build_replies(bucketed_df, partial(_trace_first_occurrences, has_seed_lists)),
        describe,
        columns,
        has_seed_lists,
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets of each text within it."""
    words = TokenizedTexts(texts, WHITESPACE_LOWERCASE_TABLE)
    return words.hashes.astype(WORD_DTYPE), words.bounds


def _hash_and_pack_words(texts: pa.Array) -> pa.Array:
    return pack_lists(*hash_words(texts))


def _seeds_from_words(
    seed_words: int, turn: int, turns: int, ids: np.ndarray, rows: pa.Array
) -> np.ndarray:
    """Extract the seeds for one pass: those whose word hashes sum to ``turn`` modulo ``turns``."""
    lists = unpack_lists(rows, WORD_DTYPE)
    words = lists.values.to_numpy().view(np.uint32)
    doc_offsets = lists.offsets.to_numpy()
    sums = words.copy()
    for offset in range(1, seed_words):
        sums[:-offset] += words[offset:]
    in_pass = sums % turns == turn
    truncated_starts = (doc_offsets[1:, None] - np.arange(1, seed_words)).ravel()
    in_pass[truncated_starts[truncated_starts >= 0]] = False
    starts = np.flatnonzero(in_pass)
    counts = np.diff(np.searchsorted(starts, doc_offsets))
    positions = starts - np.repeat(doc_offsets[:-1], counts)
    return np.stack(
        [
            np.repeat(ids, counts),
            positions,
            compute_seed_hashes(words, starts, seed_words),
        ]
    )


def _seeds_from_marks(
    seed_words: int, ids: np.ndarray, marks: pa.Array, words: pa.Array
) -> np.ndarray:
    return _seeds_from_lists(ids, extract_marked_seeds(seed_words, marks, words))


def _seeds_from_lists(ids: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    fields = (lists.flatten().field(name).to_numpy() for name in ("at", "seed"))
    return np.stack([np.repeat(ids, np.diff(lists.offsets)), *fields])


def _send_to_buckets(
    rows: DataFrame,
    columns: list[str],
    extract_seeds: Callable[..., np.ndarray],
    n_buckets: int,
    at_once: int,
) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for ids, *values in (
            chunk for batch in batches for chunk in iter_batch_slices(batch.columns)
        ):
            buffer.append(extract_seeds(ids.to_numpy(), *values))
            n_buffered += buffer[-1].shape[1]
            if n_buffered >= at_once:
                yield _pack_by_bucket(np.hstack(buffer), n_buckets)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _pack_by_bucket(np.hstack(buffer), n_buckets)

    limit_arrow_batch_size(rows.sparkSession)
    # Sort so that task retries produce identical payloads and earliest occurrences come first.
    rows = rows.select(col("doc_id").cast("bigint"), *columns).sortWithinPartitions(
        "doc_id"
    )
    return rows.mapInArrow(
        pack_partition, "bucket bigint, sender bigint, parcel binary"
    )


def _pack_by_bucket(seeds: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Pack a batch of seeds into one payload per bucket.

    A seed's first occurrence carries its count to its hash bucket; repeats are spread evenly.
    """
    hashes = seeds[2]
    counts = np.bincount(_first_occurrence_indices(hashes), minlength=len(hashes))
    bucket_ids = np.where(
        counts, hashes % n_buckets, np.arange(len(hashes)) * n_buckets // len(hashes)
    )
    hashes |= counts << SEED_HASH_BITS
    order = _stable_argsort(bucket_ids)
    starts = find_run_starts(bucket_ids[order])
    payloads = [
        _pack(chunk)
        for chunk in np.split(seeds.take(order, axis=1), starts[1:], axis=1)
    ]
    sender = np.full(len(starts), seeds[0, 0])
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]], "sender": sender, "parcel": payloads}
    )


def _build_replies(
    bucketed_df: DataFrame, reply_fn: Callable[..., tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Apply ``reply_fn`` to each bucket and pack the result into one payload per receiver."""

    def process_bucket(payloads: pa.Table) -> pa.Table:
        chunks = [_unpack(payload) for payload in payloads["parcel"].to_pylist()]
        senders = np.repeat(
            payloads["sender"].to_numpy(), [chunk.shape[1] for chunk in chunks]
        )
        seeds = np.hstack(chunks)
        counts = seeds[2] >> SEED_HASH_BITS
        seeds[2] &= SEED_MASK
        receivers, seeds = reply_fn(senders, seeds, counts)
        starts = find_run_starts(receivers)
        replies = pa.array(map(_pack, np.split(seeds, starts, axis=1)[1:]), pa.binary())
        return pa.table({"receiver": receivers[starts], "parcel": replies})

    return _repartition_and_group(bucketed_df, "bucket").applyInArrow(
        process_bucket, "receiver bigint, parcel binary"
    )


def _places(
    shares: int, _: np.ndarray, seeds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the receiver and location of each shared seed.

    Senders differ between passes, so receivers are assigned by hashing the document id.
    """
    first_idx = _first_occurrence_indices(seeds[2])
    locations = seeds[:2].compress(
        (np.bincount(first_idx, counts)[first_idx] > 1) | (counts == 0), axis=1
    )
    receivers = (mix64(locations[0].view(np.uint64)) % shares).view(np.int64)
    order = _stable_argsort(receivers)
    return receivers[order], locations.take(order, axis=1)


def _trace_first_occurrences(
    with_hashes: bool, senders: np.ndarray, seeds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return senders and their shared seeds, with deltas to the first occurrence and counts."""
    first_idx = _first_occurrence_indices(seeds[2], np.argsort(seeds[0], kind="stable"))
    total_counts = np.bincount(first_idx, counts).astype(np.int64)[first_idx]
    shared_idx = np.flatnonzero((total_counts > 1) | (counts == 0))
    shared_seeds = seeds.take(shared_idx, axis=1)
    if not with_hashes:
        # A sender only needs the hash to propagate a reply to its own repeats of the seed.
        shared_seeds[2, counts[shared_idx] == 1] = SEED_MASK + 1
    deltas = seeds[:2].take(first_idx[shared_idx], axis=1) - shared_seeds[:2]
    return senders[shared_idx], np.vstack(
        [shared_seeds, deltas, total_counts[shared_idx] * (counts[shared_idx] > 0)]
    )


def _receive_replies(
    replies_df: DataFrame, describe: DescribeFn, columns: str, with_hashes: bool = False
) -> DataFrame:
    schema = DataType.fromDDL(f"doc_id bigint, {columns}")
    arrow_schema = to_arrow_schema(schema)

    def merge_replies(payloads: pa.Table) -> pa.Table:
        seeds = np.hstack(
            [_unpack(payload) for payload in payloads["parcel"].to_pylist()]
        )
        ids = np.unique(seeds[0, find_run_starts(seeds[0])])
        sort_keys = np.searchsorted(ids, seeds[0]) * (seeds[1].max() + 1) + seeds[1]
        doc_ids, positions, *metadata = seeds.take(_stable_argsort(sort_keys), axis=1)
        fields = {"at": positions}
        if metadata:
            hashes, id_deltas, position_deltas, total_counts = metadata
            reply_idx = _resolve_reply_indices(hashes, total_counts > 0)
            fields |= {"seed": hashes} if with_hashes else {}
            fields["source_id"] = (doc_ids + id_deltas)[reply_idx]
            fields["source_at"] = (positions + position_deltas)[reply_idx]
            fields["holders"] = total_counts[reply_idx]
        offsets = np.append(find_run_starts(doc_ids), len(doc_ids))
        output_arrays = describe(
            ids, pa.ListArray.from_arrays(offsets, to_struct_array(**fields))
        )
        return pa.table([ids, *output_arrays], arrow_schema.names).cast(arrow_schema)

    return _repartition_and_group(replies_df, "receiver").applyInArrow(
        merge_replies, schema
    )


def _resolve_reply_indices(hashes: np.ndarray, has_reply: np.ndarray) -> np.ndarray:
    """Return each seed's index if it has a reply, otherwise the index of its first occurrence."""
    return np.where(
        has_reply, np.arange(len(hashes)), _first_occurrence_indices(hashes)
    )


def _repartition_and_group(df: DataFrame, key: str) -> GroupedData:
    return df.repartition(shuffle_partitions(df.sparkSession), key).groupBy(key)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``keys``.

    ``np.sort`` is much faster than ``np.argsort``, so indices are packed into the low bits of the
    keys when they fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort((keys << index_bits) | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def _first_occurrence_indices(
    hashes: np.ndarray, ranking: np.ndarray | None = None
) -> np.ndarray:
    """Return the index of each hash's first occurrence, in ``ranking`` order if given."""
    order = (
        _stable_argsort(hashes)
        if ranking is None
        else ranking[_stable_argsort(hashes[ranking])]
    )
    starts = find_run_starts(hashes[order])
    first_idx = np.empty_like(order)
    first_idx[order] = np.repeat(order[starts], np.diff(starts, append=len(order)))
    return first_idx


def _pack(seeds: np.ndarray) -> bytes:
    """Serialize a seed array to a zstd-compressed payload.

    Ids and positions are delta-encoded. All values are then zigzag-encoded and split into byte
    planes, which compress well because most bytes are 0.
    """
    deltas = seeds.copy()
    deltas[:2, 1:] -= seeds[:2, :-1]
    zigzag = np.ascontiguousarray((deltas << 1) ^ (deltas >> 63), "<i8")
    planes = zigzag.view(np.uint8).reshape(len(seeds), -1, 8).transpose(0, 2, 1).copy()
    return np.array(seeds.shape, "<u4").tobytes() + pa.compress(
        planes, "zstd", asbytes=True
    )


def _unpack(payload: bytes) -> np.ndarray:
    n_fields, n_seeds = np.frombuffer(payload, "<u4", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(payload[8:], 8 * n_fields * n_seeds, "zstd"), np.uint8
    )
    planes = planes.reshape(n_fields, 8, n_seeds)
    interleaved = np.empty((n_fields, n_seeds, 8), np.uint8)
    for byte_idx in range(8):
        interleaved[:, :, byte_idx] = planes[:, byte_idx]
    zigzag = interleaved.view("<u8").reshape(n_fields, n_seeds)
    seeds = ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64)
    np.cumsum(seeds[:2], axis=1, out=seeds[:2])
    return seeds
