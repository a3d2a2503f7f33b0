"""Mix sources by target weight and shuffle the result into shards, using only built-in functions.

Each source's documents are hashed into blocks. A source's quota consists of all its blocks once per
full epoch, plus the leading blocks needed to reach its target. The range of output shards is
recursively bisected, and at each tree node the quotas are split by a multivariate hypergeometric
draw. Each shard therefore receives blocks that a global shuffle could have assigned to it, and only
needs a local shuffle.

Results are deterministic because they do not depend on partitioning or RNG state. Sources are
stored as DataFrame rows, so they can have high cardinality, such as one per web domain.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_position,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tourmart.llm.columns import unique_column_name
from tourmart.llm.splitting_tree import allocate_quotas
from tourmart.operators.joins import lookup_join
from tourmart.operators.ranking import with_row_number
from tourmart.operators.sizing import shuffle_partitions
from tourmart.sources.scratch import materialize

_STRETCH_BLOCKS = 4096


def compute_source_targets(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Return ``documents``, ``source_size``, ``weight`` and ``target`` for each ``source``.

    ``docs`` must have a ``size`` column; nulls count as 0. ``weights`` is either a mapping from
    source to weight, where missing sources default to 0, or a sequence cycled over the sources in
    code point order, as given by ``source_number``. Null is a valid source and sorts last.

    ``share`` of the total size is allocated in proportion to the weights. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources
    by weight.
    """
    source_totals = docs.groupBy("source").agg(
        count("*").alias("documents"), F.sum(_document_size()).alias("source_size")
    )
    sources = (
        with_row_number(
            materialize(source_totals, "source-sizes"), [], [asc_nulls_last("source")]
        )
        .withColumn("source_number", col("place") - 1)
        .withColumn("weight", _source_weight(weights))
    )
    sources = materialize(sources.drop("place"), "sources")
    cap = max_epochs * col("source_size")
    uncapped_target = _solve_size_per_weight(sources, cap, share) * col("weight")
    return sources.withColumn("target", least(cap.cast("double"), uncapped_target))


def join_by_source(docs: DataFrame, per_source: DataFrame, name: str) -> DataFrame:
    """Join ``per_source`` to ``docs`` on ``source``, adding the matching row as struct ``name``.

    The join is null-safe. Documents with no matching source are dropped.
    """
    key_col = unique_column_name(docs, f"{name}_key")
    key_expr = struct(col("source").alias("source"))
    lookup = per_source.select(key_expr.alias(key_col), struct("*").alias(name))
    return lookup_join(docs.withColumn(key_col, key_expr), lookup, key_col).drop(
        key_col
    )


def mix_sources(
    docs: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    block_documents: int = 64,
    shard_blocks: int = 64,
) -> DataFrame:
    """Upsample or downsample to ``targets``, adding ``epoch``, ``shard`` and ``position`` columns.

    ``docs`` must have ``doc_id``, ``source`` and ``size`` columns, and ``targets`` is the output of
    ``compute_source_targets``. Within a source, document repeat counts differ by at most one, and
    the sampled size differs from the target by less than one document. Each shard has at most
    ``shard_blocks`` blocks of about ``block_documents`` rows; ``position`` is 1-based per shard.

    Documents are never truncated. Null ids and sources are treated as regular values. Rows with the
    same source, id and size are kept or dropped together.
    """
    location_col = unique_column_name(docs, "place")
    location = col(location_col)
    doc_hash = xxhash64(lit(seed), "doc_id", _document_size())
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    plans = targets.select(
        "source",
        "source_number",
        ceil(col("documents") / block_documents).alias("blocks"),
        full_epochs.alias("epochs"),
        (col("target") - full_epochs * col("source_size")).alias("rest"),
    )
    hashed = join_by_source(docs, plans, location_col).withColumn(
        location_col,
        struct(
            location["source_number"].alias("source_number"),
            pmod(doc_hash, location["blocks"]).alias("block"),
            doc_hash.alias("key"),
        ),
    )
    sizes = materialize(
        hashed.select(f"{location_col}.*", _document_size().alias("size")),
        "block-sizes",
    )
    plans = plans.join(_find_cutoff_blocks(sizes, plans), "source_number", "left")
    quota = col("epochs") * col("blocks") + coalesce(col("last_block") + 1, lit(0))
    plans = materialize(
        plans.withColumn("quota", quota).filter(col("quota") > 0), "quotas"
    )

    assignment_col = unique_column_name(hashed, "draw")
    assignment = col(assignment_col)
    assignments = materialize(
        _assign_blocks_to_shards(plans, shard_blocks, seed), "draws"
    )
    join_condition = [
        location[field] == assignment[field] for field in ("source_number", "block")
    ]
    mixed = hashed.join(
        assignments.select(struct("*").alias(assignment_col)), join_condition
    ).filter(
        assignment["only"].isNull()
        | array_contains(assignment["only"], location["key"])
    )
    shuffle_window = Window.partitionBy("shard").orderBy(xxhash64(location, "epoch"))
    return (
        mixed.withColumns(
            {"epoch": assignment["epoch"], "shard": assignment["shard"].cast("int")}
        )
        .repartitionById(shuffle_partitions(docs.sparkSession), "shard")
        .withColumn("position", row_number().over(shuffle_window))
        .drop(location_col, assignment_col)
    )


def _document_size() -> Column:
    return coalesce(col("size").cast("bigint"), lit(0))


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none may be negative")
    if not is_mapping:
        return get(lit(values), col("source_number") % len(values))
    matches = transform(
        lit(list(weights)), lambda source: source.eqNullSafe(col("source"))
    )
    return get(lit([0.0, *values]), array_position(matches, True).cast("int"))


def _solve_size_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Solve for the size per unit of weight, iteratively redistributing any excess over ``cap``."""
    # Use decimals so the sum does not depend on aggregation order.
    weight = col("weight").cast("decimal(38,18)")
    size_per_weight = 0.0
    while True:
        is_capped = cap < size_per_weight * col("weight")
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)).cast("double"),
        ).first()
        estimate = (
            (share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = estimate


def _find_cutoff_blocks(sizes: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the ``last_block`` of each source's partial epoch and the keys ``chosen`` from it.

    The search narrows to a range of blocks first, so no task sums all blocks of a large source.
    """
    sizes = sizes.withColumn("stretch", expr(f"block div {_STRETCH_BLOCKS}"))
    cutoffs = plans.filter(col("rest") > 0).select("source_number", "rest")
    join_keys = ["source_number"]
    for level in ("stretch", "block"):
        candidates = lookup_join(sizes, cutoffs, join_keys)
        join_keys = [*join_keys, level]
        running_total = F.sum("size").over(
            Window.partitionBy("source_number").orderBy(level)
        )
        preceding_total = running_total - col("size")
        cutoffs = (
            candidates.groupBy(*join_keys, "rest")
            .agg(F.sum("size").alias("size"))
            .withColumn("rest", col("rest") - preceding_total)
            .filter((col("rest") > 0) & (col("rest") <= col("size")))
            .drop("size")
            .transform(materialize, f"last-{level}")
        )

    def add_if_fits(acc: Column, member: Column) -> Column:
        """Add a member if it fits; the smallest may overshoot if the error does not increase."""
        is_smallest = member == element_at("members", -1)
        fits = member["size"] <= when(is_smallest, 2).otherwise(1) * acc["rest"]
        updated_acc = struct(
            (acc["rest"] - member["size"]).alias("rest"),
            array_append(acc["chosen"], member["key"]).alias("chosen"),
        )
        return when(fits, updated_acc).otherwise(acc)

    group_cols = ["source_number", "block", "rest"]
    members = (
        lookup_join(sizes, cutoffs, join_keys)
        .groupBy(*group_cols, "key")
        .agg(F.sum("size").alias("size"))
    )
    members_by_size_desc = sort_array(collect_list(struct("size", "key")), asc=False)
    initial_acc = struct("rest", array().cast("array<bigint>").alias("chosen"))
    return (
        members.groupBy(*group_cols)
        .agg(members_by_size_desc.alias("members"))
        .select(
            "source_number",
            col("block").alias("last_block"),
            aggregate("members", initial_acc, add_if_fits)["chosen"].alias("chosen"),
        )
    )


def _assign_blocks_to_shards(
    plans: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each block in each epoch.

    For a partially sampled block, ``only`` lists the keys to keep.
    """
    slots = allocate_quotas(plans.select("source_number", "quota"), shard_blocks, seed)
    is_cutoff_block = (col("epoch") == col("epochs")) & (
        col("block") == col("last_block")
    )
    return (
        lookup_join(slots, plans, "source_number")
        .withColumns(
            {"epoch": expr("int(slot div blocks)"), "block": expr("slot % blocks")}
        )
        .select(
            "source_number",
            "block",
            "epoch",
            "shard",
            when(is_cutoff_block, col("chosen")).alias("only"),
        )
    )
