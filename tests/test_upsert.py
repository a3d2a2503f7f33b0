import random
from functools import partial

import pytest

from tests import one_by_one
from tests.support import assert_same_rows, make_df, settings
from tourmart.operators.sizing import ROWS_PER_TASK_SETTING
from tourmart.operators.upsert import (
    cyclic,
    ranked,
    stretches,
    upsert,
    upsert_mixed_keys,
)

COLUMNS = ["a", "b", "c", "note", "size"]
TABLE_SCHEMA = "a bigint, b bigint, c bigint, note string, size int"
MIXED_KEY_UPSERT = partial(upsert_mixed_keys, keys=["a", "b", "c"])

# Maps each match key to the other key columns that its changes may update.
SINGLE_KEY_REWRITES = {"b": "ac"}
ACYCLIC_TWO_KEY_REWRITES = {"c": "ab", "b": "a"}
ACYCLIC_THREE_KEY_REWRITES = {"a": "bc", "b": "c", "c": ""}
CYCLIC_TWO_KEY_REWRITES = {"a": "b", "b": "a"}
CYCLIC_THREE_KEY_REWRITES = {"a": "bc", "b": "ac", "c": "ab"}


def generate_upsert_scenarios(
    seed, rewrites, num_scenarios, max_changes, stretches=None
):
    """Generate rows and changes for small, low-cardinality scenarios with disjoint key ranges."""
    rng = random.Random(seed)
    rows, changes = [], []
    for scenario in range(num_scenarios):
        cardinalities = {key: rng.choice([1, 2, 3, 6]) for key in "abc"}
        weights = [rng.random() for _ in rewrites]
        density = rng.choice([0.2, 0.5, 0.9])

        def generate_record(columns, probability):
            values = {
                key: scenario * 10 + rng.randrange(cardinalities[key]) for key in "abc"
            }
            values |= {
                "note": rng.choice(["", "x", "y", "z"]),
                "size": rng.randrange(1000),
            }
            return {
                name: values[name] for name in columns if rng.random() < probability
            }

        initial_rows = [generate_record(COLUMNS, 0.8) for _ in range(rng.randrange(5))]
        rows += initial_rows + initial_rows[:1]
        for key in rng.choices(list(rewrites), weights, k=rng.randrange(max_changes)):
            updates = generate_record(rewrites[key], density) | generate_record(
                ["note", "size"], 0.3
            )
            changes.append({"key_name": key} | generate_record([key], 1) | updates)
        changes.append({"key_name": None} | generate_record(["note", "size"], 0.5))
    rng.shuffle(changes)
    if stretches:
        run_indices = {
            key: [i for i, k in enumerate(stretches) if k == key] for key in rewrites
        }
        changes.sort(
            key=lambda change: rng.choice(run_indices.get(change["key_name"], [0]))
        )
    for position, change in enumerate(changes):
        change["seq"] = position * 3 - 100
    return rows, changes


def assert_upsert_matches_reference(
    spark, rows, changes, merge=MIXED_KEY_UPSERT, table=TABLE_SCHEMA
):
    expected = one_by_one.ReferenceTable(COLUMNS, rows)
    outcomes = [
        (change["seq"], expected.apply(change, change["key_name"]))
        for change in changes
    ]
    delivered = random.Random(0).sample(
        changes + changes[::7], len(changes) + len(changes[::7])
    )
    merged = merge(
        make_df(spark, table, rows),
        make_df(spark, f"seq bigint, key_name string, {table}", delivered),
    )
    assert_same_rows(
        merged.inserts, [(seq,) for seq, outcome in outcomes if outcome == "insert"]
    )
    assert merged.table.columns == COLUMNS
    assert_same_rows(merged.table, expected.rows)


@pytest.fixture
def only(monkeypatch):
    """Fail the test if a row-tracing strategy other than the given one is used."""

    def restrict_to(method):
        for other in {ranked, cyclic} - {method}:
            monkeypatch.delattr(other, "merge")
        if method is ranked:
            monkeypatch.setattr(cyclic, "fits_one_task", lambda *_: False)

    return restrict_to


def test_upserts_on_single_key(spark, either_size):
    rows, changes = generate_upsert_scenarios(1, SINGLE_KEY_REWRITES, 200, 12)
    assert_upsert_matches_reference(
        spark, rows, changes, lambda table, changes_df: upsert(table, changes_df, "b")
    )


def test_finds_key_runs_across_range_partitions(spark):
    keys = "a" * 200 + "b" + "a" * 3 + "c" * 150 + "ab" * 20
    changes_df = make_df(spark, "seq bigint, key_name string", [*enumerate(keys)] * 2)
    expected_starts = [
        (0, "a"),
        (200, "b"),
        (201, "a"),
        (204, "c"),
        (354, "a"),
        (355, "b"),
    ]
    assert stretches.find_key_run_starts(changes_df, 6) == expected_starts
    assert (
        stretches.find_key_run_starts(changes_df.filter("seq < 354"), 6)
        == expected_starts[:4]
    )


def test_merges_few_key_runs_without_row_tracing(spark, either_size, only):
    only(None)
    assert_upsert_matches_reference(
        spark,
        *generate_upsert_scenarios(
            2, CYCLIC_THREE_KEY_REWRITES, 300, 20, stretches="abcab"
        ),
    )


@pytest.mark.parametrize(
    "rewrites",
    [ACYCLIC_TWO_KEY_REWRITES, ACYCLIC_THREE_KEY_REWRITES],
    ids=["two", "three"],
)
def test_ranked_merge_handles_interleaved_keys(spark, either_size, only, rewrites):
    only(ranked)
    assert_upsert_matches_reference(
        spark, *generate_upsert_scenarios(3, rewrites, 1500, 30)
    )


@pytest.mark.parametrize(
    "rewrites",
    [CYCLIC_TWO_KEY_REWRITES, CYCLIC_THREE_KEY_REWRITES],
    ids=["two", "three"],
)
def test_handles_cyclic_key_rewrites(spark, only, rewrites):
    only(cyclic)
    assert_upsert_matches_reference(
        spark, *generate_upsert_scenarios(4, rewrites, 400, 12)
    )


def test_handles_cyclic_key_rewrites_in_large_change_log(spark, as_if_large, only):
    only(cyclic)
    assert_upsert_matches_reference(
        spark, *generate_upsert_scenarios(5, CYCLIC_THREE_KEY_REWRITES, 100, 4)
    )


@pytest.fixture
def replays(monkeypatch):
    """Record the number of entries in the largest task of each replay pass."""
    original_replay = cyclic._replay
    max_task_sizes = []

    def spy_on_replay(rows, entries, task, log):
        max_task_sizes.append(
            entries.groupBy(task.alias("task")).count().agg({"count": "max"}).first()[0]
        )
        return original_replay(rows, entries, task, log)

    monkeypatch.setattr(cyclic, "_replay", spy_on_replay)
    return max_task_sizes


def make_dependent_changes(length, initial_key=1000):
    """Build a chain of changes to one row, each matching on the key set by the previous change."""
    return [
        {
            "seq": 3 * n,
            "key_name": "ab"[n % 2],
            "a": initial_key + (n + 1) // 2,
            "b": initial_key + n // 2 + 1,
        }
        for n in range(length)
    ]


def test_replays_long_dependency_chain_in_one_pass(spark, either_size, replays):
    assert_upsert_matches_reference(spark, [{"a": 1000}], make_dependent_changes(2000))
    assert replays == [2001]


def test_splits_oversized_component_by_sequence(spark, monkeypatch, replays):
    monkeypatch.setattr(cyclic, "_LEAST_TASK_ENTRIES", 2)
    rows, changes = generate_upsert_scenarios(9, CYCLIC_THREE_KEY_REWRITES, 30, 10)
    changes = sorted(
        changes + make_dependent_changes(150), key=lambda change: change["seq"]
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: 100}):
        assert_upsert_matches_reference(spark, [*rows, {"a": 1000}], changes)
    assert len(replays) <= 4 and max(replays) <= 100


def test_hot_key_is_not_traced_row_by_row(spark):
    rng, num_rows = random.Random(8), 40_000
    target_df = make_df(
        spark, TABLE_SCHEMA, [{"a": 0, "b": n, "size": n} for n in range(num_rows)]
    )
    changes, value = [], -1
    for n in range(num_rows):
        value = rng.randrange(num_rows)
        changes += [(2 * n, "a", 0, value), (2 * n + 1, "b", 0, value, None, str(n))]
    merged = MIXED_KEY_UPSERT(
        target_df,
        make_df(spark, f"seq bigint, key_name string, {TABLE_SCHEMA}", changes),
    )
    assert_same_rows(
        merged.table, [(0, value, None, str(num_rows - 1), n) for n in range(num_rows)]
    )


def test_handles_rows_moving_into_and_out_of_hot_key(spark):
    rng, num_rows = random.Random(8), 2000
    rows = [{"a": 0, "b": n, "size": n} for n in range(num_rows)]
    changes = []
    for n in range(num_rows):
        changes.append(
            {"seq": 2 * n, "key_name": "a", "a": 0, "b": rng.randrange(10 * num_rows)}
        )
        changes.append(
            {"seq": 2 * n + 1, "key_name": "b", "a": n % 7, "b": n, "note": str(n)}
        )
    assert_upsert_matches_reference(spark, rows, changes)


@pytest.mark.parametrize("method", [ranked, cyclic], ids=["ranked", "replayed"])
def test_handles_key_columns_of_different_types(spark, only, method):
    only(method)
    rows, changes = generate_upsert_scenarios(6, ACYCLIC_THREE_KEY_REWRITES, 100, 15)
    for record in {id(record): record for record in rows + changes}.values():
        if "b" in record:
            record["b"] = f"code-{record['b']}"
    assert_upsert_matches_reference(
        spark, rows, changes, table=TABLE_SCHEMA.replace("b bigint", "b string")
    )


@pytest.mark.parametrize(
    "changes",
    [
        [],
        [
            {"seq": 1, "key_name": None, "note": "x"},
            {"seq": 2, "key_name": None, "note": "x"},
        ],
    ],
    ids=["empty", "keyless"],
)
def test_handles_change_log_without_keys(spark, changes):
    assert_upsert_matches_reference(spark, [{"a": 1}, {}], changes)


def test_upserts_into_empty_table(spark):
    assert_upsert_matches_reference(
        spark, [], generate_upsert_scenarios(7, ACYCLIC_THREE_KEY_REWRITES, 50, 15)[1]
    )
