"""Fingerprint documents using Merkle trees over their sections and paragraphs.

Equal root hashes imply equal texts. When roots differ, only the differing subtrees are traversed,
down to the edited sentences. Each line is a paragraph. A section ends after a blank line, and also
after about every fourth paragraph, chosen by its digest. This content-defined chunking splits texts
that have no blank lines and keeps an insertion from changing the other sections.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tourmart.llm.batches import apply_arrow_udf
from tourmart.llm.columns import unique_column_name, whole_text

# (digest, length in code points, children)
Node = tuple[bytes, int, Sequence["Node"]]
# Start and end offsets of a changed span in one text, then of its replacement in the other.
Edit = tuple[int, int, int, int]

_PARAGRAPH_RE = re.compile(r"[^\n]*\n|[^\n]+")
_SENTENCE_RE = re.compile(r"(?=[\s\S])[^.!?。]*[.!?。]*\s*")
_SECTION_PARAGRAPHS = 4
# Use separate hash prefixes (domain separation) so a leaf cannot collide with an internal node.
_LEAF, _BRANCH = b"\0", b"\1"

_NODES_SCHEMA = "array<struct<digest:string,length:int>>"
_EDITS_SCHEMA = "array<struct<start:int,end:int,other_start:int,other_end:int>>"
_COMPARISON_SCHEMA = f"struct<fingerprint:string,likeness:double,edits:{_EDITS_SCHEMA}>"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the hex root hash of each ``text`` as ``fingerprint``, along with its subtree digests.

    ``sections`` and ``paragraphs`` list digests and lengths in text order. Null text is treated as
    an empty string. Rows are processed independently, regardless of their ids.
    """

    def fingerprint_text(text: str) -> tuple:
        root = build_tree(text)
        levels = root[2], _flatten_children(root[2])
        return root[0].hex(), *(
            [(node[0].hex(), node[1]) for node in level] for level in levels
        )

    tree = apply_arrow_udf(
        lambda texts: list(map(fingerprint_text, texts.to_pylist())),
        f"fingerprint string, sections {_NODES_SCHEMA}, paragraphs {_NODES_SCHEMA}",
        whole_text(),
    )
    temp_col = unique_column_name(docs, "tree")
    fields = {
        field: col(temp_col)[field]
        for field in ("fingerprint", "sections", "paragraphs")
    }
    return docs.withColumn(temp_col, tree).withColumns(fields).drop(temp_col)


def compare_documents(docs: DataFrame, **other_texts: Column | str) -> DataFrame:
    """Add the ``fingerprint`` of each ``text`` and a comparison with each of ``other_texts``.

    Each comparison is a struct column named after its keyword argument. It holds the other text's
    ``fingerprint``, the ``edits`` that turn ``text`` into it (as code point offsets), and
    ``likeness``, the fraction of both texts covered by matching subtrees. ``likeness`` is 1 only
    for identical texts. Null texts are treated as empty strings.
    """

    def compare_batch(*columns: pa.Array) -> list:
        build_tree_cached, rows = cache(build_tree), []
        for texts in zip(*(column.to_pylist() for column in columns)):
            tree, *other_trees = map(build_tree_cached, texts)
            rows.append(
                (
                    tree[0].hex(),
                    [_compare_trees(tree, other_tree) for other_tree in other_trees],
                )
            )
        return rows

    texts = map(whole_text, ["text", *other_texts.values()])
    comparisons = apply_arrow_udf(
        compare_batch, f"fingerprint string, others array<{_COMPARISON_SCHEMA}>", *texts
    )
    temp_col = unique_column_name(docs, "merkle_comparisons")
    fields = {
        output_col: col(temp_col)["others"][index]
        for index, output_col in enumerate(other_texts)
    }
    fields = {"fingerprint": col(temp_col)["fingerprint"]} | fields
    return docs.withColumn(temp_col, comparisons).withColumns(fields).drop(temp_col)


def build_tree(text: str) -> Node:
    sections, paragraphs = [], []
    for paragraph in _PARAGRAPH_RE.findall(text):
        leaves = [
            (sha256(_LEAF + sentence.encode()).digest(), len(sentence), ())
            for sentence in _SENTENCE_RE.findall(paragraph)
        ]
        paragraphs.append(paragraph_node := _make_parent_node(leaves))
        if paragraph.isspace() or paragraph_node[0][0] % _SECTION_PARAGRAPHS == 0:
            sections.append(_make_parent_node(paragraphs))
            paragraphs = []
    return _make_parent_node(
        [*sections, _make_parent_node(paragraphs)] if paragraphs else sections
    )


def locate_edits(
    nodes: Sequence[Node],
    other_nodes: Sequence[Node],
    offset: int = 0,
    other_offset: int = 0,
) -> Iterator[Edit]:
    """Yield the edits between two same-level node sequences that start at the given offsets."""
    cursor = other_cursor = 0
    for index, other_index in [
        *_match_digests(nodes, other_nodes),
        (len(nodes), len(other_nodes)),
    ]:
        unmatched = nodes[cursor:index]
        other_unmatched = other_nodes[other_cursor:other_index]
        end = offset + _total_length(unmatched)
        other_end = other_offset + _total_length(other_unmatched)
        if (children := _flatten_children(unmatched)) and (
            other_children := _flatten_children(other_unmatched)
        ):
            yield from locate_edits(children, other_children, offset, other_offset)
        elif unmatched or other_unmatched:
            yield offset, end, other_offset, other_end
        match_length = _total_length(nodes[index : index + 1])
        offset = end + match_length
        other_offset = other_end + match_length
        cursor, other_cursor = index + 1, other_index + 1


def _compare_trees(tree: Node, other_tree: Node) -> tuple[str, float, list[Edit]]:
    edits = list(locate_edits([tree], [other_tree]))
    changed_length = sum(
        end - start + other_end - other_start
        for start, end, other_start, other_end in edits
    )
    return (
        other_tree[0].hex(),
        1 - changed_length / max(tree[1] + other_tree[1], 1),
        edits,
    )


def _make_parent_node(children: Sequence[Node]) -> Node:
    digest = sha256(b"".join([_BRANCH, *[child[0] for child in children]])).digest()
    return digest, _total_length(children), children


def _total_length(nodes: Sequence[Node]) -> int:
    return sum([node[1] for node in nodes])


def _flatten_children(nodes: Sequence[Node]) -> list[Node]:
    return [child for node in nodes for child in node[2]]


def _match_digests(
    nodes: Sequence[Node], other_nodes: Sequence[Node]
) -> list[tuple[int, int]]:
    """Pair equal digests in order and return the longest increasing subsequence of index pairs."""
    indices_by_digest = defaultdict(list)
    for index in reversed(range(len(other_nodes))):
        indices_by_digest[other_nodes[index][0]].append(index)
    pairs = [
        (index, indices_by_digest[node[0]].pop())
        for index, node in enumerate(nodes)
        if indices_by_digest.get(node[0])
    ]

    tails, chains = [], [None]
    for pair in pairs:
        length = bisect_left(tails, pair[1])
        tails[length : length + 1] = [pair[1]]
        chains[length + 1 : length + 2] = [(pair, chains[length])]
    matches, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        matches.append(pair)
    return matches[::-1]
