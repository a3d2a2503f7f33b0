"""Helpers for building small tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tourmart.catalog import equivalent_sql
from tourmart.schemas import SCHEMAS

BASE_TIMESTAMP = datetime(2025, 3, 3, 12, tzinfo=timezone.utc)


@contextmanager
def settings(spark, values):
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. ``schema`` is a table name or a DDL string."""
    schema = SCHEMAS.get(schema) or spark.createDataFrame([], schema).schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(tables_dir, **tables):
    """Write every table to ``tables_dir`` as Parquet. Omitted tables are written empty."""
    tables_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


def load(tables_dir, name):
    """Read a table as a list of dicts without using Spark."""
    return pq.read_table(Path(tables_dir) / f"{name}.parquet").to_pylist()


def make_message_rows(*messages):
    """Build ``messages`` table rows from (queue, body) pairs, with ``seq`` starting at 1."""
    return [
        (
            seq,
            queue,
            body if isinstance(body, bytes) else body.encode(),
            BASE_TIMESTAMP,
            BASE_TIMESTAMP,
        )
        for seq, (queue, body) in enumerate(messages, start=1)
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return float(f"{value:.9e}") if isinstance(value, float) else value


def rows_of(result):
    """Convert a DataFrame, Arrow table or iterable of rows to a list of normalized tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [
        tuple(map(_normalize_value, row.values() if isinstance(row, dict) else row))
        for row in result
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, ignoring order but counting duplicates."""
    actual = Counter(rows_of(actual))
    expected = Counter(rows_of(expected))
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert not extra and not missing, f"surplus {extra[:5]}, lacking {missing[:5]}"


def run_sql(sql, tables_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_equivalent_sql(job, tables_dir):
    return run_sql(equivalent_sql(job), tables_dir)


def _columns(table):
    return [
        (c.name, "time" if pa.types.is_timestamp(c.type) else c.type)
        for c in table.schema
    ]


def assert_matches_sql(job, spark, tables_dir):
    """Assert that the job and its equivalent SQL return the same rows, column names and types."""
    actual = job(spark, tables_dir).toArrow()
    expected = run_equivalent_sql(job, tables_dir)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(actual, expected)
