"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Sets are compared in tiles of bounded size. A tile holds sets from one size band, each with a
parity bitmap of its shingle hashes. Every bit that differs between two bitmaps implies a shingle
found in only one of the sets, so a bit count gives an upper bound on their overlap (Sandes, Teodoro
and Melo, "Bitmap Filter", 2020). Pairs that pass the filter are intersected as sorted arrays.

Tiling entire bands would take quadratic time, so three steps prune the candidate pairs without
introducing false negatives:

1. Exclude exact duplicates.
2. Exclude sets with too many shingles that occur in no other set.
3. Compare the remaining sets only if they share one of their rarest shingles (the prefix filter).

Shingles are compared by 64-bit hashes.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tourmart.llm.batches import apply_arrow_udf, each_list, to_struct_array
from tourmart.llm.documents import (
    select_join_keys,
    deduplicate_by_id,
    split_exact_duplicates,
)
from tourmart.llm.words import (
    WHITESPACE_LOWERCASE_TABLE,
    TokenizedTexts,
    iter_ngram_hashes,
    mix64,
)
from tourmart.operators.components import connected_components
from tourmart.operators.joins import lookup_join
from tourmart.operators.ranking import top_per_group
from tourmart.operators.reshape import union_all
from tourmart.sources.scratch import keeps_only_result, materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

_TILE_SIDE = 256
_BITS_PER_SHINGLE = 2
_MAX_BITMAP_LONGS = 128
# Step 2 samples shingles at this multiple of the fraction that a set may leave unmatched.
_PROBE_SURPLUS = 1.5
# Buckets with more candidate pairs than this are first compared against a few pivots. This repeats
# as long as each round leaves at most _MAX_REMAINING_FRACTION of the unconnected sets.
_HOT_BUCKET_PAIRS = 4096
_PIVOTS = 4
_MAX_REMAINING_FRACTION = 0.8


class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Words are split on ASCII whitespace, with A to Z lowercased. A set holds the distinct runs of
    ``width`` words, or the whole sequence if that is shorter. A null or blank text has an empty
    set and matches nothing, not even its duplicates. Rows with a null id are dropped, and rows that
    share an id are deduplicated, keeping the text that sorts first.

    The constructor materializes the sets. ``copies`` maps each exact duplicate's ``doc_id`` to
    ``first_id``, the lowest id with the same text.
    """

    def __init__(
        self,
        docs: DataFrame,
        percent: int = SIMILAR_PERCENT,
        width: int = SHINGLE_WORDS,
    ) -> None:
        if not 0 < percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        self._percent = percent
        texts, self.copies = split_exact_duplicates(
            deduplicate_by_id(docs.select("doc_id", "text"))
        )
        self._loners = materialize(_loners(texts, percent, width), "loners")
        candidate_ids = texts.select("doc_id").join(self._loners, "doc_id", "left_anti")
        candidate_ids = select_join_keys(
            materialize(candidate_ids, "linkable"), "doc_id"
        )
        sets = texts.join(candidate_ids, "doc_id", "left_semi").select(
            "doc_id", _shingles_with_bitmaps(percent, width).alias("set")
        )
        self._sets = materialize(sets.select("doc_id", "set.*"), "sets")
        self._prefixes = materialize(_prefixes(self._sets, percent), "prefixes")

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct texts as ``low_id``, ``high_id`` and ``similarity``.

        Each text is identified by its lowest id. Output is quadratic in the size of a
        near-duplicate cluster.
        """
        members = self._prefixes.withColumn("group", col("doc_id"))
        return self._compare(
            _prepare_buckets(members.withColumnRenamed("shingle", "bucket"))
        )

    def classes(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id`` (its component's lowest id)."""
        roots = self._roots()
        canonical = (
            self._loners.unionByName(self._sets.select("doc_id", "size"))
            .join(roots, col("doc_id") == col("node"), "left")
            .select("doc_id", col("size").cast("bigint"), coalesce("root", "doc_id"))
        )
        canonical = materialize(
            canonical.toDF("doc_id", "n_shingles", "component_id"), "classes"
        )
        duplicates = lookup_join(
            self.copies, canonical.withColumnRenamed("doc_id", "first_id"), "first_id"
        )
        component = coalesce(when(col("n_shingles") > 0, col("component_id")), "doc_id")
        return canonical.union(duplicates.select("doc_id", "n_shingles", component))

    def _roots(self) -> DataFrame:
        """Find connected components without comparing all pairs in a near-duplicate cluster.

        Each set is first compared with one likely match. Sets still unconnected in hot buckets are
        then compared with a few pivots. The full search runs last and skips connected pairs.
        """
        likely_match = min_by("first_holder", "remaining").alias("bucket")
        probes = (
            self._prefixes.groupBy("doc_id")
            .agg(likely_match)
            .filter("doc_id != bucket")
        )
        pivots = probes.select(col("bucket").alias("doc_id"), "bucket").distinct()
        edges = self._introduce(probes, pivots)
        roots = None
        n_unconnected = math.inf
        while roots is None or not edges.isEmpty():
            roots = connected_components(edges if roots is None else roots.union(edges))
            with_roots = self._prefixes.join(
                roots, col("doc_id") == col("node"), "left"
            )
            with_roots = with_roots.withColumn("group", coalesce("root", "doc_id"))
            members = _prepare_buckets(
                with_roots.withColumnRenamed("shingle", "bucket")
            )

            hot_members = members.filter(col("open_pairs") > _HOT_BUCKET_PAIRS)
            probes = hot_members.filter("is_stray")
            prev_unconnected = n_unconnected
            n_unconnected = probes.count()
            if not 0 < n_unconnected <= _MAX_REMAINING_FRACTION * prev_unconnected:
                break
            pivots = top_per_group(
                hot_members,
                ["bucket"],
                [xxhash64("doc_id", lit(n_unconnected))],
                _PIVOTS,
            )
            probes = probes.groupBy("doc_id").agg(
                max_by("bucket", "open_pairs").alias("bucket")
            )
            edges = self._introduce(probes, pivots.select("doc_id", "bucket"))
        edges = self._compare(members).drop("similarity")
        return roots if edges.isEmpty() else connected_components(roots.union(edges))

    def _introduce(self, probes: DataFrame, pivots: DataFrame) -> DataFrame:
        """Return the similar pairs between ``probes`` and ``pivots`` within each ``bucket``."""
        sides = probes.withColumn("group", lit(0)), pivots.withColumn("group", lit(1))
        members = union_all(sides).withColumn("remaining", lit(None).cast("int"))
        return self._compare(_prepare_buckets(members)).drop("similarity")

    def _compare(self, members: DataFrame) -> DataFrame:
        """Return the similar pairs across groups within each bucket from ``_prepare_buckets``."""
        rows, columns = _partition_into_tiles(members, self._sets)
        left, right = col("one"), col("other")
        sizes = left["size"] + right["size"]
        hamming_distance = aggregate(
            zip_with(
                left["bitmap"], right["bitmap"], lambda a, b: bit_count(a.bitwiseXOR(b))
            ),
            lit(0),
            lambda total, bits: total + bits,
        )
        max_overlap = least(
            left["size"], right["size"], left["remaining"], right["remaining"]
        )
        ids = left["doc_id"], right["doc_id"]
        pairs = (
            rows.join(columns, ["bucket", "band", "tile_row", "tile_column"])
            .filter(
                (left["group"] != right["group"]) & (left["at_home"] | right["at_home"])
            )
            .filter(self._suffices(max_overlap, sizes))
            .filter(self._suffices((sizes - hamming_distance) / 2, sizes))
            .select(least(*ids).alias("low_id"), greatest(*ids).alias("high_id"))
        )
        return materialize(
            self._verify(materialize(pairs.distinct(), "candidates")), "links"
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        pairs = candidates
        for side in ("high", "low"):
            key = f"{side}_id"
            sets = self._sets.select(
                col("doc_id").alias(key), col("shingles").alias(side)
            )
            candidate_sets = sets.join(
                select_join_keys(candidates, key), key, "left_semi"
            )
            pairs = lookup_join(pairs, candidate_sets, key, skewed_like=candidates)
        overlap, sizes = col("overlap"), col("sizes")
        with_overlap = pairs.select(
            "low_id",
            "high_id",
            (F.size("low") + F.size("high")).alias("sizes"),
            apply_arrow_udf(_intersection_sizes, "int", "low", "high").alias("overlap"),
        )
        similarity = (overlap / (sizes - overlap)).alias("similarity")
        return with_overlap.filter(self._suffices(overlap, sizes)).select(
            "low_id", "high_id", similarity
        )

    def _suffices(self, overlap: Column, sizes: Column) -> Column:
        """Check whether two sets with this overlap and combined size meet the Jaccard threshold."""
        overlap = overlap.cast("bigint")
        sizes = sizes.cast("bigint")
        return 100 * overlap >= self._percent * (sizes - overlap)


@keeps_only_result
def similarity_classes(
    docs: DataFrame, percent: int = SIMILAR_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``classes`` of a ``JaccardJoin`` and clean up its intermediate tables."""
    return JaccardJoin(docs, percent, width).classes()


def drop_near_duplicates(
    docs: DataFrame, percent: int = SIMILAR_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster found by ``JaccardJoin``.

    Rows with a null id belong to no cluster and are always kept.
    """
    duplicates = similarity_classes(docs, percent, width).filter(
        "doc_id != component_id"
    )
    deduplicated = deduplicate_by_id(docs).join(
        select_join_keys(duplicates, "doc_id"), "doc_id", "left_anti"
    )
    return docs.filter(col("doc_id").isNull()).unionByName(deduplicated)


def _loners(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Return ``doc_id`` and ``size`` of sets with too many unshared shingles to match any other.

    Only shingles with a low hash are counted, consistently across sets. This sample is enough to
    prune most sets; the rest just go through the full comparison.
    """
    sample_fraction = min(1.0, _PROBE_SURPLUS * (100 - percent) / 100)
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def sample_shingles(batch: pa.Array) -> pa.Array:
        sets = _build_shingle_sets(batch, width)
        samples = [
            shingles[: shingles.searchsorted(max_hash, "right")] for shingles in sets
        ]
        return to_struct_array(
            size=list(map(len, sets)), shingles=pa.array(samples, pa.list_(pa.int64()))
        )

    sampled = apply_arrow_udf(
        sample_shingles, "size int, shingles array<bigint>", "text"
    ).alias("probed")
    doc_frequencies = (
        texts.select("doc_id", sampled)
        .select("doc_id", "probed.*")
        .select("doc_id", "size", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(c).alias(c) for c in ("doc_id", "size")),
        )
    )
    unshared_counts = (
        doc_frequencies.filter(col("holders") == 1).groupBy("doc_id", "size").count()
    )
    size = col("size").cast("bigint")
    return unshared_counts.filter(100 * (size - col("count")) < percent * size).drop(
        "count"
    )


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a similar set.

    ``remaining`` counts the set's shingles from that one onward, ordered rarest first.
    """
    postings = sets.select("doc_id", "size", explode("shingles").alias("shingle"))
    shared = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first_holder")
    )
    shared = materialize(shared.filter(col("holders") > 1), "shared-shingles")
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("shingle")
    )
    return (
        lookup_join(postings, shared, "shingle")
        .withColumn("remaining", row_number().over(by_frequency_desc))
        .filter(
            100 * col("remaining").cast("bigint")
            >= percent * col("size").cast("bigint")
        )
        .select("doc_id", "shingle", "first_holder", "remaining")
    )


def _prepare_buckets(members: DataFrame) -> DataFrame:
    """Keep buckets with multiple groups, and flag sets outside the largest group as ``is_stray``.

    ``remaining``, if not null, is an upper bound on the overlap that a bucket has to detect.
    """
    members = materialize(
        members.select("bucket", "doc_id", "group", "remaining"), "members"
    )
    bucket_size = F.sum("count")
    n_outside_largest = bucket_size - F.max("count")
    buckets = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "group"))["group"].alias("largest"),
            (n_outside_largest.cast("double") * bucket_size).alias("open_pairs"),
            ceil(n_outside_largest / _TILE_SIDE).alias("tile_rows"),
            ceil(bucket_size / _TILE_SIDE).alias("tile_columns"),
        )
    )
    buckets = materialize(buckets.filter(col("tile_rows") > 0), "buckets")
    with_stats = lookup_join(members, buckets, "bucket")
    return materialize(
        with_stats.withColumn("is_stray", col("group") != col("largest")), "mixed"
    )


def _partition_into_tiles(
    members: DataFrame, sets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Partition each bucket into a tile grid: ``is_stray`` sets as rows, all sets as columns."""
    with_signatures = members.join(
        sets.select("doc_id", "size", "signatures"), "doc_id"
    )
    with_signatures = with_signatures.select("*", inline("signatures"))
    member = struct("doc_id", "group", "size", "remaining", "at_home", "bitmap")

    def build_join_side(
        df: DataFrame, alias: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return df.select(
            "bucket",
            "band",
            pmod(xxhash64("doc_id"), col(f"{hashed_axis}s")).alias(hashed_axis),
            explode(sequence(lit(0), col(f"{replicated_axis}s") - 1)).alias(
                replicated_axis
            ),
            member.alias(alias),
        )

    return (
        build_join_side(
            with_signatures.filter("is_stray"), "one", "tile_row", "tile_column"
        ),
        build_join_side(with_signatures, "other", "tile_column", "tile_row"),
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = TokenizedTexts(texts, WHITESPACE_LOWERCASE_TABLE)
    widths = np.minimum(words.counts, width)
    short_text_hashes = {}
    for count, ngram_hashes in zip(
        range(1, width + 1), iter_ngram_hashes(words.hashes)
    ):
        text_starts = words.bounds[:-1][words.counts == count]
        short_text_hashes.update(zip(text_starts.tolist(), ngram_hashes[text_starts]))
    ngram_hashes[list(short_text_hashes)] = list(short_text_hashes.values())
    hashes = mix64(ngram_hashes).view(np.int64)

    sets = []
    for start, end in zip(words.bounds, words.bounds[1:] - np.maximum(widths, 1) + 1):
        shingles = np.sort(hashes[start:end])
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def _shingles_with_bitmaps(percent: int, width: int) -> Column:
    """Compute a text's sorted shingles, with one bitmap for its size band and one for the next.

    Bands are wide enough that similar sets always fall in the same or adjacent bands.
    """
    ratio = 100 / percent + 0.01

    def build_signature(
        shingles: np.ndarray, band_offset: int
    ) -> tuple[int, bool, np.ndarray]:
        band = int(math.log(max(len(shingles), 1), ratio)) + band_offset
        bits = 64 * min(
            math.ceil(_BITS_PER_SHINGLE * ratio ** (band + 1) / 64), _MAX_BITMAP_LONGS
        )
        parities = np.bincount(shingles % bits, minlength=bits) & 1
        return band, band_offset == 0, np.packbits(parities).view(np.int64)

    def build_sets_with_signatures(texts: pa.Array) -> list:
        sets = _build_shingle_sets(texts, width)
        return [
            (
                len(shingles),
                shingles,
                [build_signature(shingles, 0), build_signature(shingles, 1)],
            )
            for shingles in sets
        ]

    signatures_schema = "array<struct<band:int,at_home:boolean,bitmap:array<bigint>>>"
    return apply_arrow_udf(
        build_sets_with_signatures,
        f"size int, shingles array<bigint>, signatures {signatures_schema}",
        "text",
    )


def _intersection_sizes(lows: pa.Array, highs: pa.Array) -> list[int]:
    return [
        np.count_nonzero(low.take(low.searchsorted(high), mode="clip") == high)
        for low, high in zip(each_list(lows), each_list(highs))
    ]
