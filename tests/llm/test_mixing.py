from collections import Counter
from math import comb
from statistics import pvariance

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    tokenize_text,
)
from tests.support import assert_same_rows, make_df, load
from tourmart.llm import mixing, splitting_tree
from tourmart.llm.jobs import mixture_report
from tourmart.llm.mixing import mix_sources, compute_source_targets
from tourmart.llm.splitting_tree import (
    allocate_quotas,
    sample_hypergeometric,
    permute_index,
)

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_targets(sizes):
    """Compute targets for weights 1, 2, 3, 1, ..., redistributing any excess over three epochs."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: n % 3 + 1 for n, name in enumerate(names)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = {
            name: 3 * sizes[name]
            for name in weights
            if scale * weights[name] > 3 * sizes[name]
        }
        if not over_cap:
            return capped | {name: scale * weight for name, weight in weights.items()}
        capped |= over_cap
        weights = {
            name: weight for name, weight in weights.items() if name not in over_cap
        }


def test_samples_follow_hypergeometric_distribution(spark):
    params = (lit(n).cast("bigint") for n in (20, 15, 9))
    histogram = (
        spark.range(40_000)
        .groupBy(sample_hypergeometric(*params, col("id")).alias("k"))
        .count()
    )
    pmf = {k: comb(15, k) * comb(5, 9 - k) / comb(20, 9) for k in range(4, 10)}
    assert {k: n / 40_000 for k, n in histogram.collect()} == pytest.approx(
        pmf, abs=0.008
    )


@pytest.mark.parametrize("count", [1, 2, 1024, 1031])
def test_permute_index_is_a_pseudorandom_permutation(spark, count):
    permuted_df = spark.range(count).select(
        permute_index(col("id"), lit(count), lit(7))
    )
    indices = [index for (index,) in permuted_df.collect()]
    assert sorted(indices) == list(range(count))
    assert len({(b - a) % count for a, b in zip(indices, indices[1:])}) >= count // 2


@pytest.mark.parametrize("pools", [256, 2], ids=["own-pools", "shared-pools"])
def test_allocate_quotas_assigns_each_slot_once_with_random_shuffle_variance(
    spark, monkeypatch, pools
):
    monkeypatch.setattr(splitting_tree, "_POOLS", pools)
    quotas = {0: 30_000, 1: 1, 4: 60_007}
    rows = allocate_quotas(
        make_df(spark, "source_number int, quota bigint", list(quotas.items())), 90, 0
    )
    rows = rows.collect()
    assert sorted(row[:2] for row in rows) == [
        (s, n) for s in quotas for n in range(quotas[s])
    ]
    assert set(Counter(row.shard for row in rows).values()) == {89, 90}
    counts_by_shard = Counter(row.shard for row in rows if row.source_number == 0)
    assert pvariance(counts_by_shard.values()) == pytest.approx(
        90 * 1 / 3 * 2 / 3, rel=0.15
    )


def test_skewed_mix_meets_targets_and_is_deterministic(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_STRETCH_BLOCKS", 4)
    sources = ["hot"] * 60 + ["Z", "é", "é", "😀", "￿"] + [None] * 20
    rows = [(n, sources[n % 85], n % 50) for n in range(6000)]
    docs = with_conflicting_columns(make_df(spark, SIZED_DOCS_SCHEMA, rows))
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    targets = compute_source_targets(docs, [1, 2, 3])
    assert dict(targets.select("source", "target").collect()) == pytest.approx(
        reference_targets(sizes)
    )

    mixed_df = mix_sources(docs, targets, block_documents=16, shard_blocks=30)
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "hashpartitioning(shard" not in plan
    assert_conflicting_columns_preserved(mixed_df)
    mixed_rows = mixed_df.collect()
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    for source, target in reference_targets(sizes).items():
        assert (
            abs(sum(row.size for row in mixed_rows if row.source == source) - target)
            < 25
        )
        source_copy_counts = {
            copy_counts[doc_id]
            for doc_id, doc_source, _ in rows
            if doc_source == source
        }
        assert (
            max(source_copy_counts) - min(source_copy_counts) <= 1
            and max(source_copy_counts) <= 3
        )
    for key in (("doc_id", "epoch"), ("shard", "position")):
        assert len({(row[key[0]], row[key[1]]) for row in mixed_rows}) == len(
            mixed_rows
        )
    assert_same_rows(mix_sources(docs.repartition(3), targets, 0, 16, 30), mixed_rows)


def test_mix_handles_high_cardinality_sources(spark):
    rows = [(n, f"site{n}" if n % 3 else None, 1 + n % 7) for n in range(160_000)]
    docs = make_df(spark, SIZED_DOCS_SCHEMA, rows)
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    targets = compute_source_targets(docs, [1, 2, 3])
    assert_same_rows(
        targets.select("source", "target"), reference_targets(sizes).items()
    )
    sampled_sizes = (
        mix_sources(docs, targets).groupBy("source").agg(F.sum("size").alias("taken"))
    )
    joined_df = targets.join(
        sampled_sizes, targets["source"].eqNullSafe(sampled_sizes["source"]), "left"
    )
    assert joined_df.filter("abs(coalesce(taken, 0) - target) > 3.5").isEmpty()


def test_mix_is_unchanged_without_broadcast_joins(spark, request):
    rows = [(n, ["hot", "hot", None, f"site{n}"][n % 4], n % 9) for n in range(200)]
    docs = with_conflicting_columns(make_df(spark, SIZED_DOCS_SCHEMA, rows))
    expected = mix_sources(
        docs, compute_source_targets(docs, [1, 2, 3]), 0, 4, 8
    ).collect()
    request.getfixturevalue("as_if_large")
    mixed_df = mix_sources(docs, compute_source_targets(docs, [1, 2, 3]), 0, 4, 8)
    assert_same_rows(mixed_df, expected)


def test_named_weights_and_edge_case_rows(spark):
    rows = [
        (None, None, 5),
        (None, None, 5),
        (1, "a", None),
        (1, "a", 10**12),
        (2, "unnamed", 7),
    ]
    docs = make_df(spark, SIZED_DOCS_SCHEMA, [*rows, (3, "blank", 0)]).withColumn(
        "shard", lit("replaced")
    )
    targets = compute_source_targets(
        docs, {None: 1, "a": 1, "blank": 1}, share=9, max_epochs=2
    )
    mixed_df = mix_sources(docs, targets).select("doc_id", "source", "size", "shard")
    assert_same_rows(mixed_df, [(*row, 0) for row in rows[:4] * 2])


def test_empty_input(spark):
    docs = make_df(spark, SIZED_DOCS_SCHEMA, [])
    assert mix_sources(docs, compute_source_targets(docs, [1])).isEmpty()


def test_mixture_report_on_sample_documents(spark, small_tables):
    docs = load(small_tables, "documents")
    sizes = Counter()
    sampled_sizes = Counter()
    report = {row.doc_id: row for row in mixture_report(spark, small_tables).collect()}
    for doc in docs:
        row = report[doc["doc_id"]]
        assert row.size == len(tokenize_text(doc["text"])) and row.taken in [
            n * row.size for n in range(4)
        ]
        sizes[doc["source"]] += row.size
        sampled_sizes[doc["source"]] += row.taken
    for row in report.values():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(reference_targets(sizes)[row.source]),
        )
        max_doc_size = max(
            other.size for other in report.values() if other.source == row.source
        )
        assert abs(sampled_sizes[row.source] - row.target) < max_doc_size
