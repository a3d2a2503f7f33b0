"""Detect and remove long passages that are exact or near duplicates of text in earlier documents.

Uses the seed-chain-align method from genome alignment:

1. Every word k-mer is a seed, with k small enough that near duplicates share many (``seeding``).
2. Each shared seed is joined to its first occurrence in the corpus, so the number of matches is
   linear rather than quadratic in the number of documents that contain a passage.
3. The matches between a document and an earlier one are chained and aligned by ``chaining``.

A seed may first occur in a document that contains only a fragment of the passage. Seeds not covered
by any passage (probes) are therefore joined to further occurrences (postings, or ``holders``): the
earliest few, and then all, deduplicated by context. Runs of a repeated word all produce the same
seed, so their join key also includes the surrounding words.

Words are compared by hashes, which are stored once. Each seed's state is encoded in one byte, its
mark, and its hash is recomputed from the words on demand.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    asc,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tourmart.llm.batches import (
    apply_arrow_udf,
    each_list,
    pack_lists,
    to_struct_array,
    unpack_lists,
)
from tourmart.llm.chaining import (
    align,
    find_diagonal_matches,
    merge_overlapping_matches,
    may_align,
)
from tourmart.llm.columns import unique_column_name, whole_text, word_count
from tourmart.llm.documents import (
    join_annotations,
    broadcast_if_small,
    select_join_keys,
    deduplicate_by_id,
    row_keys,
    split_exact_duplicates,
)
from tourmart.llm.seeding import (
    BITMAP_LONGS,
    MAX_SEED_WORDS,
    WORD_DTYPE,
    SeedingParams,
    encode_marks,
    hash_seed_contexts,
    filter_dense_seeds,
    find_first_matches,
    max_gap_words,
    extract_marked_seeds,
    probes,
    choose_seeding_params,
    build_neighbourhood_bitmaps,
    encode_traced_marks,
    find_word_runs,
)
from tourmart.llm.shared_seeds import hash_words, find_shared_seeds, trace_seed_sources
from tourmart.llm.spans import WORD_SPANS, cut_spans, merge_ranges, words_in
from tourmart.llm.words import WHITESPACE_LOWERCASE_TABLE, TokenizedTexts
from tourmart.operators.bipartite import BLOCK_SIZE, in_parallel
from tourmart.operators.joins import lookup_join
from tourmart.operators.ranking import top_per_group
from tourmart.operators.reshape import union_all
from tourmart.operators.sizing import bucket_count, has_small_input
from tourmart.session import tuned
from tourmart.sources.scratch import (
    keeps_only_result,
    materialize,
    scratch_path,
    scratch_scope,
    write_bucketed,
)

MIN_WORDS = 50
MIN_IDENTITY = 0.8

# Postings per seed to try before trying all. Avoids most pairs for heavily duplicated passages.
_EARLY_SOURCES = 8
_LEAST_PAIRS_AT_ONCE = 25_000
# Number of rounds used to bucket the hashed words, each with its own shuffle.
_SEARCH_ROUNDS = 2
# Seeds in a segment of this many words are co-located, as their bitmaps compress to about one.
_SEGMENT_WORDS = 128
_NUM_PARTITION_KEYS = 1 << 16
# Number of postings shuffled per batch, for each text.
_HOLDERS_PER_TEXT = 10
_SPARK_CONF_OVERRIDES = {
    # Each step materializes its result, so shuffle cleanup need not wait for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Pairs are small but expensive to process, so even small partitions are worth a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Avoid reshuffling inputs that are already partitioned by a subset of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}
_PAIR_COLUMNS = "doc_id", "source_id"
_MATCH_COLUMNS = "at", "source_at", "run", "source_run"
_MATCHES_SCHEMA = "array<struct<at:int,source_at:int,run:int,source_run:int,words:int>>"
_DENSE_SEEDS_SCHEMA = "marks binary, n_seeds int"
_SOURCE_MATCHES_SCHEMA = (
    f"marks binary, pairs array<struct<source_id:bigint,matches:{_MATCHES_SCHEMA}>>"
)
_RUN_FIELDS = "length:int,repeats:int,extent:int,exits:array<bigint>"
_RUNS_SCHEMA = f"array<struct<at:int,{_RUN_FIELDS}>>"
_HASHED_WORDS_SCHEMA = f"struct<words:binary,n_words:int,runs:{_RUNS_SCHEMA}>"
_SEED_FIELDS = f"at:int,seed:bigint,holders:bigint,{_RUN_FIELDS},bitmap:array<bigint>,run:int,before:bigint"
_PROBES_SCHEMA = f"array<struct<{_SEED_FIELDS},needed:int,ample:int>>"
_POSTINGS_SCHEMA = f"array<struct<{_SEED_FIELDS},gained:int,home:bigint>>"
_CONTEXTS_SCHEMA = "array<struct<at:int,context:bigint>>"
# Join subkeys that match two runs without a shared exit: one side's exits are unknown, or the
# repeated word alone may form a passage in the probe's cluster, solid or mixed with other words.
_OPEN_PROBE, _OPEN_HOLDER, _SOLID, _MIXED = range(4)
_PASSAGES_SCHEMA = """
    array<struct<first_word:int,end_word:int,source_first_word:int,source_end_word:int,matched:int>>
"""


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY
) -> DataFrame:
    """Return one row per passage of ``min_words`` or more shared with a document with a lower id.

    Each row has ``doc_id`` and ``source_id``, the passage's ``first_word`` and ``end_word``
    (zero-based, end-exclusive), the same offsets for the source, and the number of words
    ``matched``, which is at least ``min_identity`` of either side. Passages may overlap. They begin
    and end with matching words, and exclude outlying matches that do not make up for the edits
    needed to reach them.

    Words are split on ASCII whitespace, and A to Z are lowercased. Repeats within one document are
    ignored. Null texts have no words. Rows with a null id are skipped, and rows that share an id
    are deduplicated, keeping the text that sorts first.
    """
    return _passages(
        deduplicate_by_id(docs.select("doc_id", "text")), min_words, min_identity
    )


def drop_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY
) -> DataFrame:
    """Remove ``find_repeated_passages`` results from each ``text``, keeping first occurrences.

    All rows are kept and gain ``removed_spans`` (relative to the original text),
    ``n_words_removed`` and the sorted ``source_ids``. Rows skipped by the search are unchanged;
    identical rows get the same result.
    """
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text"))
    passages = collect_list(struct("first_word", "end_word", "source_id")).alias("note")
    passages = materialize(
        _passages(unique_docs, min_words, min_identity).groupBy("doc_id").agg(passages),
        "found",
    )
    annotations = materialize(
        unique_docs.select("doc_id", *row_keys()).join(passages, "doc_id"), "cuts"
    )

    repeats_col = unique_column_name(docs, "repeats")
    repeats = col(repeats_col)
    spans = col("removed_spans")
    affected_text = whole_text(when(repeats.isNotNull(), col("text")))
    source_ids = array_sort(array_distinct(repeats["source_id"]))
    updates = {
        "text": cut_spans(col("text"), spans),
        "n_words_removed": words_in(spans),
        "source_ids": coalesce(source_ids, array()),
    }
    return (
        join_annotations(docs, annotations, repeats_col)
        .withColumn(
            "removed_spans",
            apply_arrow_udf(_compute_spans, WORD_SPANS, affected_text, repeats),
        )
        .withColumns(updates)
        .drop(repeats_col)
    )


@keeps_only_result
def _passages(docs: DataFrame, min_words: int, min_identity: float) -> DataFrame:
    if min_words < 2 * MAX_SEED_WORDS:
        raise ValueError(f"min_words must be at least {2 * MAX_SEED_WORDS}")
    if not 0 < min_identity <= 1:
        raise ValueError("min_identity must be above 0 and at most 1")
    seeding = choose_seeding_params(min_words, min_identity)
    with tuned(docs.sparkSession, _SPARK_CONF_OVERRIDES):
        texts, duplicates = split_exact_duplicates(docs)
        buckets = bucket_count(docs, octet_length("text"))
        hashed = _materialize_hashed_words(
            texts, seeding, max_gap_words(min_words, min_identity), buckets
        )
        candidate_docs = _find_candidate_docs(hashed, seeding, buckets)
        passages = _align_candidates(
            candidate_docs, buckets, seeding, min_words, min_identity
        )
        id_type = docs.schema["doc_id"].dataType
        passages = passages.withColumns(
            {c: col(c).cast(id_type) for c in ("doc_id", "source_id")}
        )
        return passages.union(_exact_duplicate_passages(texts, duplicates, min_words))


def _align_candidates(
    suspects: DataFrame,
    buckets: int,
    seeding: SeedingParams,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Align against each seed's first occurrence, then against later ones for uncovered seeds."""
    lengths = broadcast_if_small(
        materialize(suspects.select("doc_id", "n_words"), "lengths")
    )
    batch_size = max(lengths.count(), _LEAST_PAIRS_AT_ONCE)
    query_docs = suspects.filter(col("n_words") >= min_words)
    is_eligible_source = col("n_words") / min_words >= min_identity

    @keeps_only_result
    def align_in_batches(pairs: DataFrame) -> DataFrame:
        pairs = materialize(_order_pair_by_length(pairs, lengths), "matches")
        # Each pair carries a copy of its words, so limit a batch to about one pair per text.
        num_batches = pairs.count() // batch_size + 1
        batch_id = pmod(xxhash64("doc_id", "source_id"), num_batches)
        batches = (pairs.filter(batch_id == i) for i in range(num_batches))
        aligned = (
            _align(batch, suspects, min_words, min_identity) for batch in batches
        )
        return union_all(materialize(batch, "aligned") for batch in aligned)

    @keeps_only_result
    def align_other_sources(uncovered: DataFrame, earliest: int | None) -> DataFrame:
        seed_lookup = _build_seed_lookup(uncovered)
        postings = _holders(
            seed_lookup, suspects, buckets, is_eligible_source, seeding, earliest
        )
        num_batches = postings.count() // (_HOLDERS_PER_TEXT * batch_size) + 1
        probe_seeds = uncovered.join(seed_lookup.drop("last_id"), "seed")
        probe_seeds = _keyed_probes(probe_seeds, min_words, min_identity)
        sides = _recount_postings(
            probe_seeds, _keyed_postings(postings, seeding, min_words, min_identity)
        )
        batches = (
            [side.filter(col("home") % num_batches == i) for side in sides]
            for i in range(num_batches)
        )
        joined = (
            _find_candidate_matches(*batch, "home", _implied_match_threshold())
            for batch in batches
        )
        matches = union_all(materialize(batch, "joined") for batch in joined)
        match_set = collect_set(
            struct(*_MATCH_COLUMNS, lit(seeding.words).alias("words"))
        )
        return align_in_batches(
            matches.groupBy("doc_id", "source_id").agg(match_set.alias("matches"))
        )

    passages = initial_passages = align_in_batches(
        query_docs.select("doc_id", inline("pairs"))
    )
    uncovered = _unexplained(query_docs, passages, seeding)
    if not uncovered.isEmpty():
        early_passages = align_other_sources(uncovered, _EARLY_SOURCES)
        passages = passages.union(early_passages)
        changed_ids = select_join_keys(early_passages, "doc_id")
        recomputed = _unexplained(
            query_docs.join(changed_ids, "doc_id", "left_semi"), passages, seeding
        )
        pending = uncovered.filter(col("holders") > _EARLY_SOURCES)
        uncovered = pending.join(changed_ids, "doc_id", "left_anti").union(recomputed)
    if not uncovered.isEmpty():
        passages = passages.union(align_other_sources(uncovered, None))
    return initial_passages.union(_drop_nested_passages(passages)).distinct()


def _exact_duplicate_passages(
    texts: DataFrame, duplicates: DataFrame, min_words: int
) -> DataFrame:
    """Return one passage per long enough exact duplicate, with the first copy as its source."""
    originals = texts.join(
        select_join_keys(duplicates, "first_id", "doc_id"), "doc_id", "left_semi"
    )
    lengths = originals.select("doc_id", word_count().cast("int")).toDF("first_id", "n")
    lengths = materialize(lengths, "copied").filter(col("n") >= min_words)
    full_span = lit(0), col("n")
    return lookup_join(duplicates, lengths, "first_id").select(
        "doc_id", "first_id", *full_span, *full_span, "n"
    )


def _materialize_hashed_words(
    texts: DataFrame, seeding: SeedingParams, gap: int, buckets: int
) -> DataFrame:
    """Materialize each document's hashed ``words``, word count and ``runs``.

    The output is bucketed by ``doc_id``, so later joins do not have to shuffle it.
    """
    num_rounds = 1 if has_small_input(texts) else _SEARCH_ROUNDS
    texts = texts.withColumn("doc_id", col("doc_id").cast("bigint"))
    round_id = pmod(F.hash("doc_id"), buckets) % num_rounds
    hashed = apply_arrow_udf(
        partial(_hash_texts, seeding, gap), _HASHED_WORDS_SCHEMA, "text"
    ).alias("hashed")
    batches = (
        texts.filter(round_id == i).select("doc_id", hashed) for i in range(num_rounds)
    )
    batches = [
        batch.select("doc_id", "hashed.*").repartition(buckets, "doc_id")
        for batch in batches
    ]
    return write_bucketed(
        batches, scratch_path(texts.sparkSession, "words"), "doc_id", buckets
    )


def _find_candidate_docs(
    hashed: DataFrame, seeding: SeedingParams, buckets: int
) -> DataFrame:
    """Return the documents whose shared seeds are dense enough to form a passage.

    Adds the ``marks`` of those seeds, and the ``pairs`` with the documents where they first occur.
    """

    def summarize_seeds(doc_ids: np.ndarray, seeds: pa.ListArray) -> list[pa.Array]:
        return [
            encode_traced_marks(doc_ids, seeds),
            find_first_matches(seeding, doc_ids, seeds),
        ]

    path = scratch_path(hashed.sparkSession, "traced")
    with scratch_scope(hashed.sparkSession):
        dense_docs = hashed.join(_dense(hashed, seeding).hint("shuffle_hash"), "doc_id")
        traced = trace_seed_sources(
            dense_docs,
            summarize_seeds,
            _SOURCE_MATCHES_SCHEMA,
            seed_words=seeding.words,
        )
        traced = materialize(traced, "traces").repartition(buckets, "doc_id")
        traced = write_bucketed(traced, path, "doc_id", buckets)
    return hashed.join(traced.hint("shuffle_hash"), "doc_id")


@keeps_only_result
def _dense(hashed: DataFrame, seeding: SeedingParams) -> DataFrame:
    def summarize_seeds(_: np.ndarray, seeds: pa.ListArray) -> list[pa.Array]:
        dense_seeds = filter_dense_seeds(seeding, seeds)
        return [encode_marks(dense_seeds), dense_seeds.value_lengths()]

    marked = find_shared_seeds(
        hashed, seeding.words, describe=summarize_seeds, columns=_DENSE_SEEDS_SCHEMA
    )
    return marked.filter(col("n_seeds") > 0)


@keeps_only_result
def _unexplained(
    suspects: DataFrame, found: DataFrame, seeding: SeedingParams
) -> DataFrame:
    """Return the seeds outside the ``found`` passages that must be probed to find any others."""

    def select_probes(
        marks: pa.Array, words: pa.Array, runs: pa.Array, passages: pa.Array
    ) -> pa.Array:
        return probes(
            seeding, extract_marked_seeds(seeding.words, marks, words), runs, passages
        )

    known_passages = found.groupBy("doc_id").agg(
        collect_list(struct("first_word", "end_word")).alias("passages")
    )
    suspects = suspects.join(
        materialize(known_passages, "known").hint("shuffle_hash"), "doc_id", "left"
    )
    probe_seeds = apply_arrow_udf(
        select_probes, _PROBES_SCHEMA, "marks", "words", "runs", "passages"
    )
    return suspects.select("doc_id", inline(probe_seeds))


def _build_seed_lookup(probe_seeds: DataFrame) -> DataFrame:
    """Map each probed seed to the last document that probes it and a partition key, ``home``.

    The key is derived from one of the segments that probe the seed, so neighbouring seeds are
    usually co-located.
    """
    partition_key = pmod(
        F.max(_segment_key("doc_id", "at")), _NUM_PARTITION_KEYS
    ).alias("home")
    seed_lookup = probe_seeds.groupBy("seed").agg(
        F.max("doc_id").alias("last_id"), partition_key
    )
    return broadcast_if_small(materialize(seed_lookup, "wanted-seeds"))


def _segment_key(id_col: str, at: str) -> Column:
    return xxhash64(id_col, floor(col(at) / _SEGMENT_WORDS))


@keeps_only_result
def _holders(
    sought: DataFrame,
    suspects: DataFrame,
    buckets: int,
    may_lend: Column,
    seeding: SeedingParams,
    earliest: int | None,
) -> DataFrame:
    """Return postings for the ``sought`` seeds, keeping the first occurrence per context.

    If set, ``earliest`` limits each seed to that many of its first occurrences. Only occurrences
    before the last document that probes a seed can be a source. Bitmaps are built last to keep
    them out of this function's shuffles.
    """

    def extract_seed_hashes(marks: pa.Array, words: pa.Array) -> pa.Array:
        seeds = extract_marked_seeds(seeding.words, marks, words)
        return pa.ListArray.from_arrays(seeds.offsets, seeds.values.field("seed"))

    def hash_contexts(selected: pa.Array, marks: pa.Array, words: pa.Array) -> pa.Array:
        seeds = extract_marked_seeds(seeding.words, marks, words)
        return hash_seed_contexts(
            seeding, selected, seeds, unpack_lists(words, WORD_DTYPE)
        )

    def build_postings(selected, kept_positions, marks, words, runs) -> pa.Array:
        return build_neighbourhood_bitmaps(
            seeding,
            selected,
            kept_positions,
            extract_marked_seeds(seeding.words, marks, words),
            runs,
        )

    def collect_by_doc(df: DataFrame, output_col: str, *fields: str) -> DataFrame:
        sorted_structs = sort_array(collect_list(struct(*fields))).alias(output_col)
        return df.repartition(buckets, "doc_id").groupBy("doc_id").agg(sorted_structs)

    exploded = posexplode(
        apply_arrow_udf(extract_seed_hashes, "array<bigint>", "marks", "words")
    ).alias("index", "seed")
    seeds = suspects.select("doc_id", exploded).join(sought, "seed")
    seeds = seeds.filter(col("doc_id") < col("last_id"))
    if earliest:
        seeds = top_per_group(seeds, ["seed"], [asc("doc_id"), asc("index")], earliest)
    selected = collect_by_doc(seeds, "chosen", "index", "home")
    selected = write_bucketed(
        selected, scratch_path(seeds.sparkSession, "chosen"), "doc_id", buckets
    )
    sources = suspects.filter(may_lend).join(selected.hint("shuffle_hash"), "doc_id")
    contexts = apply_arrow_udf(
        hash_contexts, _CONTEXTS_SCHEMA, "chosen", "marks", "words"
    )
    first_per_context = sources.select("doc_id", inline(contexts))
    first_per_context = top_per_group(
        first_per_context, ["context"], [asc("doc_id"), asc("at")], 1
    )
    sources = sources.join(
        collect_by_doc(first_per_context, "kept", "at").hint("shuffle_hash"), "doc_id"
    )
    postings = apply_arrow_udf(
        build_postings, _POSTINGS_SCHEMA, "chosen", "kept", "marks", "words", "runs"
    )
    renames = {name: f"source_{name}" for name in ("at", "run", "bitmap", "before")}
    sources = sources.select(col("doc_id").alias("source_id"), inline(postings))
    return sources.withColumnsRenamed(renames)


def _collapse_runs(seeds: DataFrame) -> DataFrame:
    """Run-length encode rows that differ only by consecutive positions, with the count in ``run``.

    A word that is repeated n times in one text and m in another then matches once, not n * m times.
    Input that already has a ``run`` column is returned unchanged.
    """
    if "run" in seeds.columns:
        return seeds
    group_cols = seeds.drop("at").columns
    run_id = col("at") - row_number().over(
        Window.partitionBy(*group_cols).orderBy("at")
    )
    runs = seeds.withColumn("stretch", run_id).groupBy(*group_cols, "stretch")
    return runs.agg(F.min("at").alias("at"), count("*").cast("int").alias("run")).drop(
        "stretch"
    )


def _keyed_probes(
    probe_seeds: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Expand each probe into one row per join key that may yield a passage."""
    length = col("length")
    repeats = col("repeats")
    has_enough_repeats = (col("extent") >= min_words) & (
        repeats / min_words >= min_identity
    )
    run_subkey = when(
        has_enough_repeats, when(repeats == length, _SOLID).otherwise(_MIXED)
    )
    subkeys = concat("exits", array(lit(_OPEN_HOLDER), run_subkey))
    return _expand_seed_keys(
        probe_seeds, when(repeats > 0, subkeys).otherwise(array(lit(_OPEN_PROBE)))
    )


def _keyed_postings(
    holders: DataFrame, seeding: SeedingParams, min_words: int, min_identity: float
) -> DataFrame:
    """Expand each posting into one row per join key that may yield a passage no earlier one does.

    If only the repeated word matches, a long enough earlier solid run makes the posting redundant.
    """
    length = col("length")
    repeats = col("repeats")
    max_length = when(repeats == length, length).otherwise(repeats / min_identity)
    is_dominated = exists(
        "longest",
        lambda run: (run["length"] >= max_length)
        & (run["source_id"] < col("source_id")),
    )
    is_run_source = (repeats / min_words >= min_identity) & ~coalesce(
        is_dominated, lit(False)
    )
    # Only single-word seeds can occur both inside and outside runs.
    is_open = (repeats == 0) & ((length > 0) | (seeding.words == 1))
    subkeys = array(
        lit(_OPEN_PROBE),
        when(is_open, _OPEN_HOLDER),
        when(is_run_source & (max_length >= min_words), _SOLID),
        when(is_run_source, _MIXED),
    )
    longest_runs = _longest_runs(holders, min_words * min_identity)
    run_postings = lookup_join(holders.filter(length > 0), longest_runs, "seed", "left")
    holders = run_postings.unionByName(
        holders.filter(length == 0), allowMissingColumns=True
    )
    return _expand_seed_keys(
        holders, when(repeats > 0, concat("exits", subkeys)).otherwise(subkeys)
    )


def _longest_runs(holders: DataFrame, min_length: float) -> DataFrame:
    """Return each seed's solid runs of ``min_length`` or more words that exceed all earlier ones."""
    solid_runs = holders.filter(
        (col("length") >= min_length) & (col("repeats") == col("length"))
    )
    first_per_length = solid_runs.groupBy("seed", "length").agg(
        F.min("source_id").alias("source_id")
    )
    earliest_id = F.min("source_id").over(
        Window.partitionBy("seed").orderBy(desc("length"))
    )
    longest_runs = first_per_length.withColumn(
        "is_longest", col("source_id") == earliest_id
    ).filter("is_longest")
    run_list = collect_list(struct("length", "source_id")).alias("longest")
    return materialize(longest_runs.groupBy("seed").agg(run_list), "longest-runs")


def _expand_seed_keys(seeds: DataFrame, subkeys: Column) -> DataFrame:
    """Explode ``subkeys`` and hash each non-null value into the ``seed`` join key."""
    exploded = seeds.withColumn("way", explode(subkeys)).filter(col("way").isNotNull())
    keyed = exploded.withColumn("seed", xxhash64("seed", "way"))
    return keyed.drop("way", "length", "repeats", "extent", "exits", "longest")


def _recount_postings(probe_seeds: DataFrame, holders: DataFrame) -> list[DataFrame]:
    """Set ``holders`` on both sides to the remaining posting count, or 1 if one block suffices."""
    counts = holders.filter(col("holders") > BLOCK_SIZE).groupBy("seed").count()
    counts = materialize(counts.filter(col("count") > BLOCK_SIZE), "frequent-seeds")
    sides = (
        lookup_join(side, counts, "seed", "left") for side in (probe_seeds, holders)
    )
    posting_count = coalesce("count", lit(1))
    return [side.withColumn("holders", posting_count).drop("count") for side in sides]


def _find_candidate_matches(
    probe_seeds: DataFrame,
    holders: DataFrame,
    partition_col: str = "seed",
    implied_threshold: Column | None = None,
) -> DataFrame:
    """Join probes to postings in earlier documents that may share enough neighbouring seeds.

    Postings of a frequent seed are salted into blocks to spread its pairs across tasks.
    Matches with at least ``implied_threshold`` common bits are redundant and are dropped.
    """
    # Every posting has the seed's own bit set, so a probe that needs only that bit needs no bitmap.
    needs_bitmap = col("needed") > 1
    empty_bitmap = array_repeat(lit(0), BITMAP_LONGS)
    overrides = {"needed": lit(0), "bitmap": empty_bitmap}
    overrides = {
        name: when(needs_bitmap, col(name)).otherwise(default)
        for name, default in overrides.items()
    }
    probe_seeds = _collapse_runs(
        _flatten_bitmap(probe_seeds.withColumns(overrides), "bitmap")
    )
    holders = _flatten_bitmap(holders, "source_bitmap")
    # Round up to a power of two so that seeds of similar frequency map a segment to the same block.
    num_blocks = F.pow(2, ceil(log2(ceil(col("holders") / BLOCK_SIZE)))).cast("bigint")
    probe_seeds = probe_seeds.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    holders = holders.withColumn(
        "block", pmod(_segment_key("source_id", "source_at"), num_blocks)
    )
    probe_seeds, holders = (
        in_parallel(side, partition_col, "block") for side in (probe_seeds, holders)
    )
    bitmap_pairs = (
        (col(f"bitmap_{n}"), col(f"source_bitmap_{n}")) for n in range(BITMAP_LONGS)
    )
    common_bits = sum(
        bit_count(probe.bitwiseAND(source)) for probe, source in bitmap_pairs
    )
    # A shortfall wraps around to a large surplus, so that the bits are counted only once per pair.
    bit_limit = 64 * BITMAP_LONGS + 1
    surplus = pmod(common_bits - col("needed"), 2 * bit_limit)
    surplus_limit = coalesce(lit(implied_threshold), lit(bit_limit)) - col("needed")
    return (
        probe_seeds.join(
            holders.hint("merge"),
            sorted({partition_col, "seed", "block"}, reverse=True),
        )
        .filter(
            (col("source_id") < col("doc_id"))
            & (surplus_limit > 0)
            & (surplus < surplus_limit)
        )
        .select("doc_id", "source_id", *_MATCH_COLUMNS)
    )


def _implied_match_threshold() -> Column:
    """Return the common bit count that guarantees the two seeds one word earlier also join.

    Alignment extends their match over this one, so a shared fragment yields one row per pair.
    """
    return when(col("before") == col("source_before"), col("ample") + col("gained"))


def _flatten_bitmap(df: DataFrame, bitmap: str) -> DataFrame:
    """Split a bitmap into one column per long to avoid per-pair bounds and null checks in joins."""
    bitmap_cols = {
        f"{bitmap}_{n}": coalesce(get(bitmap, n), lit(0)) for n in range(BITMAP_LONGS)
    }
    return df.withColumns(bitmap_cols).drop(bitmap)


def _drop_nested_passages(found: DataFrame) -> DataFrame:
    """Drop passages contained in another. For identical spans, keep the earliest source."""
    sort_keys = (
        "first_word",
        desc("end_word"),
        "source_id",
        "source_first_word",
        "source_end_word",
    )
    window = Window.partitionBy("doc_id").orderBy(*sort_keys, desc("matched"))
    max_prev_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new = col("end_word") > coalesce(max_prev_end, lit(0))
    return found.withColumn("is_new", is_new).filter("is_new").drop("is_new")


def _order_pair_by_length(pairs: DataFrame, lengths: DataFrame) -> DataFrame:
    """Add ``shorter_id`` and ``longer_id``, ordering each pair's documents by word count."""
    for key in _PAIR_COLUMNS:
        pairs = pairs.join(lengths.toDF(key, f"{key}_words"), key)
    sides = [
        struct(col(f"{key}_words").alias("n"), col(key).alias("id"))
        for key in _PAIR_COLUMNS
    ]
    ids = least(*sides)["id"].alias("shorter_id"), greatest(*sides)["id"].alias(
        "longer_id"
    )
    return pairs.select(*_PAIR_COLUMNS, "matches", *ids)


def _align(
    pairs: DataFrame, suspects: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Join each materialized pair to its documents' words, shorter first, and align them."""

    def align_pair(is_shorter, shorter, longer, *runs) -> list:
        words, source_words = (shorter, longer) if is_shorter else (longer, shorter)
        if not may_align(words, source_words, min_words, min_identity):
            return []
        matches = merge_overlapping_matches(*find_diagonal_matches(*runs))
        return align(words.data, source_words.data, matches, min_words, min_identity)

    def align_pairs(is_shorter, shorter, longer, *runs) -> list:
        columns = (
            unpack_lists(shorter, WORD_DTYPE),
            unpack_lists(longer, WORD_DTYPE),
            *runs,
        )
        return list(map(align_pair, is_shorter.to_pylist(), *map(each_list, columns)))

    joined = pairs
    for key, words_col in (("shorter_id", "shorter"), ("longer_id", "longer")):
        words = suspects.select("doc_id", "words").toDF(key, words_col)
        words_lookup = words.join(select_join_keys(pairs, key), key, "left_semi")
        joined = lookup_join(joined, words_lookup, key, skewed_like=pairs)
    is_shorter = col("doc_id") == col("shorter_id")
    inputs = (
        is_shorter,
        "shorter",
        "longer",
        *(f"matches.{name}" for name in (*_MATCH_COLUMNS, "words")),
    )
    return joined.select(
        "doc_id",
        "source_id",
        inline(apply_arrow_udf(align_pairs, _PASSAGES_SCHEMA, *inputs)),
    )


def _hash_texts(seeding: SeedingParams, gap: int, texts: pa.Array) -> pa.Array:
    hashes, offsets = hash_words(texts)
    runs = find_word_runs(seeding, gap, pa.ListArray.from_arrays(offsets, hashes))
    return to_struct_array(
        words=pack_lists(hashes, offsets), n_words=np.diff(offsets), runs=runs
    )


def _compute_spans(texts: pa.Array, repeats: pa.Array) -> list:
    tokenized = TokenizedTexts(texts, WHITESPACE_LOWERCASE_TABLE)
    rows = []
    for text_index, passages in enumerate(repeats.to_pylist()):
        ranges = merge_ranges(
            (passage["first_word"], passage["end_word"]) for passage in passages or ()
        )
        rows.append([tokenized.span(text_index, *word_range) for word_range in ranges])
    return rows
