"""Tests that a bucketed scratch table is not shuffled when joined on its bucket key."""

from tests.support import assert_same_rows
from tourmart.sources.scratch import materialize, scratch_path, write_bucketed


def test_join_shuffles_only_unbucketed_side(spark, as_if_large, capsys):
    tables_before = spark.catalog.listTables()
    df = spark.range(100).selectExpr("id", "2 * id AS twice").repartition(3, "id")
    bucketed_df = write_bucketed(df, scratch_path(spark, "rows"), "id", 3)
    joined_df = bucketed_df.join(materialize(spark.range(0, 200, 40), "keys"), "id")
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(joined_df, [(0, 0), (40, 80), (80, 160)])
    assert spark.catalog.listTables() == tables_before
