"""Read input tables with their declared schemas."""

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tourmart.schemas import SCHEMAS, TABLES, merge_schemas
from tourmart.sources.files import ClusterPath
from tourmart.sources.outputs import OutputFolder


def read_table(
    spark: SparkSession, tables_dir: str, name: str, all_columns: bool = False
) -> DataFrame:
    """Read ``NAME.parquet`` from a folder, falling back to the table published there.

    A folder never contains both. With ``all_columns``, the file's undeclared columns are included
    after the declared ones.
    """
    path = f"{tables_dir}/{name}.parquet"
    if not ClusterPath(spark, path).exists():
        return OutputFolder(spark, str(tables_dir)).read(name)
    stored_schema = spark.read.parquet(path).schema if all_columns else StructType()
    return spark.read.schema(merge_schemas(SCHEMAS[name], stored_schema)).parquet(path)


def read_tables(
    spark: SparkSession, tables_dir: str, *names: str, all_columns: bool = False
) -> dict[str, DataFrame]:
    """Read the given tables (all six stored tables by default) into a dict keyed by name."""
    return {
        name: read_table(spark, tables_dir, name, all_columns)
        for name in names or TABLES
    }


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that Spark knows is small, unlike one built from an empty list."""
    return spark.range(0).select(
        *(lit(None).cast(c.dataType).alias(c.name) for c in schema)
    )


class LazyTables(Mapping[str, DataFrame]):
    """A mapping of the six stored tables that loads each one on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self._open = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)
