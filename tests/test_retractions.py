"""Test reading a table with retracted rows."""

from tests.support import assert_same_rows, make_df
from tourmart.sources.outputs import OutputFolder


def test_retraction_joins_on_hash_and_handles_collisions(spark, tmp_path, capsys):
    # Spark's hash skips nulls, so the first three rows have the same hash.
    schema = "a bigint, b bigint"
    rows = [(1, None), (1, None), (None, 1), (2, 2)]
    output = OutputFolder(spark, str(tmp_path)).publish(
        {"pairs": make_df(spark, schema, rows)}
    )
    remaining = output.publish(
        retract={"pairs": make_df(spark, schema, rows[:1])}
    ).read("pairs")
    remaining.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and all("xxhash64" in line for line in joins)
    assert_same_rows(remaining, rows[1:])
