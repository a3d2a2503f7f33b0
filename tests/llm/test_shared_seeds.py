"""Repeated words and frequent seeds must not cause a row explosion in the passage search."""

import random
from collections import Counter
from itertools import product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_same_rows, make_df
from tourmart.llm.chaining import find_diagonal_matches, merge_overlapping_matches
from tourmart.llm.passages import _find_candidate_matches, _collapse_runs
from tourmart.llm.seeding import BITMAP_LONGS
from tourmart.llm.shared_seeds import find_shared_seeds
from tourmart.session import tuned

PLACES = st.integers(0, 40)
RUNS = st.integers(1, 9)


def test_finds_shared_seeds_across_buckets(spark):
    rng = random.Random(0)
    ids = [-(2**63), 2**63 - 1, *range(60)]
    texts = {n: rng.choices("aaaabcdefghijklm", k=rng.randint(0, 40)) for n in ids}
    seeds = {n: list(zip(words, words[1:], words[2:])) for n, words in texts.items()}
    counts = Counter(seed for doc_seeds in seeds.values() for seed in doc_seeds)
    shared_positions = {
        n: [pos for pos, seed in enumerate(seeds[n]) if counts[seed] > 1] for n in ids
    }
    docs = make_df(
        spark, "doc_id bigint, text string", [(n, " ".join(texts[n])) for n in ids]
    )
    result = find_shared_seeds(docs, 3, at_once=50).select("doc_id", "seeds.at")
    assert dict(result.collect()) == {
        n: positions for n, positions in shared_positions.items() if positions
    }


@given(st.lists(st.tuples(PLACES, PLACES, RUNS, RUNS), min_size=1, max_size=4))
def test_run_matches_are_equivalent_to_all_seed_pairs(runs):
    pairs = [
        (pos + i, source_pos + j, 3)
        for pos, source_pos, n, m in runs
        for i, j in product(range(n), range(m))
    ]
    expected = merge_overlapping_matches(*np.array(pairs).T)
    assert (
        merge_overlapping_matches(*find_diagonal_matches(*np.array(runs).T, 3))
        == expected
    )


def test_repeated_word_matches_once_per_run(spark):
    schema = "doc_id bigint, at int, seed bigint, holders bigint, bitmap array<bigint>"
    probe_rows = [
        (2, pos, 0, 600, [2 * pos + 1] * BITMAP_LONGS, -pos) for pos in range(300)
    ]
    source_rows = [
        (1, pos, 0, 600, [1] * BITMAP_LONGS) for pos in range(301) if pos != 100
    ]
    renames = {"doc_id": "source_id"} | {
        name: f"source_{name}" for name in ("at", "run", "bitmap")
    }
    source_runs = _collapse_runs(
        make_df(spark, schema, source_rows)
    ).withColumnsRenamed(renames)
    matches = _find_candidate_matches(
        make_df(spark, f"{schema}, needed int", probe_rows), source_runs
    )
    assert_same_rows(matches, [(2, 1, 0, 0, 300, 100), (2, 1, 0, 101, 300, 200)])


def test_overlapping_overrides_restore_session_config(spark):
    config_key = "spark.sql.parquet.compression.codec"
    original_value = spark.conf.get(config_key)
    first = tuned(spark, {config_key: "zstd"})
    second = tuned(spark, {config_key: "gzip"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "gzip"
    assert spark.conf.get(config_key) == original_value
