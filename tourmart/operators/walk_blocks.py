"""Per-task operations on item blocks and member blocks during a random walk.

Two blocks are *peers* if a link connects them. Both sort their shared items in the same order, so a
message is a list of ``amounts`` without ids. An ``inbox`` has one message per peer, sorted by peer.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_SORT_ORDER = [("peer", "ascending"), ("item", "ascending")]


def member_block(links: pa.Table) -> pa.Table:
    """Build a member block with each link's item index into the amounts, and its member index."""
    links = links.sort_by(_SORT_ORDER)
    item_indices, member_indices = (
        _dictionary_encode(links[side]).indices for side in ("item", "member")
    )
    return _pack_block_row(links, places=item_indices, members=member_indices)


def item_block(counts: pa.Table) -> pa.Table:
    """Build an item block with items, degrees, each amount's item index and peer message sizes."""
    counts = counts.sort_by(_SORT_ORDER)
    items = _dictionary_encode(counts["item"])
    degrees = np.bincount(items.indices.to_numpy(), counts["count"].to_numpy()).astype(
        np.int64
    )
    peers, sizes = np.unique(counts["peer"].to_numpy(), return_counts=True)
    routing_table = {"numbers": items.indices, "peers": peers, "sizes": sizes}
    return _pack_block_row(
        counts, items=items.dictionary, degrees=degrees, **routing_table
    )


def each_block(
    work: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (work(block) for batch in batches for block in batch.to_struct_array())


def to_members(
    even_share: float, damping: float, block: pa.StructScalar
) -> pa.RecordBatch:
    """Build messages that distribute each item's score equally among its members."""
    contributions = _compute_scores(even_share, damping, block) / _column_to_numpy(
        block, "degrees"
    )
    amounts = contributions[_column_to_numpy(block, "numbers")]
    return _build_messages(
        block,
        _column_to_numpy(block, "peers"),
        _column_to_numpy(block, "sizes"),
        amounts,
    )


def to_items(block: pa.StructScalar) -> pa.RecordBatch:
    """Build messages that distribute each member's incoming score equally among its items."""
    item_indices = _column_to_numpy(block, "places")
    member_indices = _column_to_numpy(block, "members")
    peers, amounts = block["inbox"].values.flatten()
    contributions = np.bincount(
        member_indices, amounts.flatten().to_numpy()[item_indices]
    ) / np.bincount(member_indices)
    item_totals = np.bincount(item_indices, contributions[member_indices])
    return _build_messages(
        block, peers.to_numpy(), amounts.value_lengths().to_numpy(), item_totals
    )


def results(
    even_share: float, damping: float, block: pa.StructScalar
) -> pa.RecordBatch:
    item_columns = {"item": block["items"].values, "degree": block["degrees"].values}
    return pa.record_batch(
        item_columns | {"score": _compute_scores(even_share, damping, block)}
    )


def _compute_scores(
    even_share: float, damping: float, block: pa.StructScalar
) -> np.ndarray:
    if "inbox" not in block:
        return np.full(len(block["items"]), even_share)
    amounts = block["inbox"].values.field("amounts").flatten().to_numpy()
    return (1 - damping) * even_share + damping * np.bincount(
        _column_to_numpy(block, "numbers"), amounts
    )


def _build_messages(
    sender: pa.StructScalar, peers: np.ndarray, sizes: np.ndarray, amounts: np.ndarray
) -> pa.RecordBatch:
    payloads = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), amounts)
    sender_ids = np.full(len(peers), sender["block"].as_py())
    return pa.record_batch({"block": peers, "peer": sender_ids, "amounts": payloads})


def _column_to_numpy(block: pa.StructScalar, name: str) -> np.ndarray:
    return block[name].values.to_numpy()


def _dictionary_encode(values: pa.ChunkedArray) -> pa.DictionaryArray:
    """Dictionary-encode ``values``, assigning indices in order of first appearance."""
    return values.combine_chunks().dictionary_encode()


def _pack_block_row(rows: pa.Table, **arrays: pa.Array | np.ndarray) -> pa.Table:
    columns = {
        name: pa.ListArray.from_arrays([0, len(arr)], arr)
        for name, arr in arrays.items()
    }
    return pa.table({"block": rows["block"][:1], **columns})
