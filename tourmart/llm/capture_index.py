"""A globally sorted index of web captures, built with an external merge sort.

Each task that reads archives writes its captures as a sorted run. The rows are then evenly
range-partitioned, and one task per partition merges its segments of all runs with a loser tree.
Partitioning uses the full sort key, so a frequently captured URL spans several partitions.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    spark_partition_id,
    split,
    struct,
    trim,
    unix_micros,
)
from pyspark.sql.types import LongType, StructField, StructType

from tourmart.llm.loser_tree import merge_runs
from tourmart.operators.sizing import rows_per_task
from tourmart.sources.scratch import materialize

_SORT_KEY = ["url_key", "micros", "tie", "archive", "offset"]
_ROWS_PER_READ = 256
_ROWS_PER_BATCH = 8192
# Skips the scheme, user info and "www" prefix; captures the host, port, path and query.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)


def url_key(url: Column) -> Column:
    """Build a SURT-style key: ``http://www.Example.org/a/?y&x`` becomes ``org,example)/a?x&y``.

    Canonicalization ignores case, scheme, user info, a leading ``www``, default ports, a trailing
    slash, query parameter order and the fragment. Null is treated as an empty URL.
    """
    normalized_url = lower(trim(coalesce(url, lit(""))))
    host, port, path, query = (
        regexp_extract(normalized_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = array_join(array_sort(array_remove(split(query, "&"), "")), "&")
    base_key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)$", ""),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
    )
    return concat_ws("?", base_key, nullif(sorted_query, lit("")))


def index_captures(captures_df: DataFrame) -> DataFrame:
    """Assign each ``read_warc`` row a global ``position``, ordered by ``url_key`` and capture time.

    Positions start at 1, so each URL's history is a contiguous range of the index. Ties are broken
    by ``page_id``, then archive and offset. Null timestamps and page IDs sort first.
    The payload column is dropped; all other columns and all rows are preserved.
    """
    spark = captures_df.sparkSession
    min_long = lit(-(2**63))
    keyed_df = captures_df.drop("payload", "url_key", "position").select(
        url_key(col("url")).alias("url_key"),
        coalesce(unix_micros("captured_at"), min_long).alias("micros"),
        coalesce("page_id", min_long).alias("tie"),
        coalesce("archive", lit("")).alias("archive"),
        coalesce("offset", min_long).alias("offset"),
        struct("*").alias("capture"),
    )
    # Rows with consecutive IDs belong to the same sorted run.
    runs_df = keyed_df.sortWithinPartitions(*_SORT_KEY).withColumn(
        "row", monotonically_increasing_id()
    )
    runs_df = materialize(runs_df, "capture-runs")

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        runs_df.count() // rows_per_task(spark) + 1,
    )
    schema = StructType(
        [
            runs_df.schema["capture"],
            runs_df.schema["url_key"],
            StructField("rank", LongType()),
        ]
    )
    merged_df = runs_df.repartitionByRange(num_partitions, *_SORT_KEY).mapInArrow(
        _merge_range, schema
    )
    merged_df = materialize(
        merged_df.withColumn("range", spark_partition_id()), "capture-index"
    )

    partition_offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets_df = (
        merged_df.groupBy("range")
        .count()
        .select("range", partition_offset.alias("ahead"))
    )
    position = (col("ahead") + col("rank")).alias("position")
    return merged_df.join(materialize(offsets_df, "offsets"), "range").select(
        "capture.*", "url_key", position
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    table = pa.Table.from_batches(input_batches).combine_chunks()
    sort_keys = table.select(_SORT_KEY)

    def iter_run(start: int, end: int) -> Iterator[tuple]:
        for chunk_start in range(start, end, _ROWS_PER_READ):
            chunk = sort_keys.slice(chunk_start, min(_ROWS_PER_READ, end - chunk_start))
            yield from zip(
                *(column.to_pylist() for column in chunk.columns),
                range(chunk_start, end),
            )

    run_bounds = [
        0,
        *(np.flatnonzero(np.diff(table["row"].to_numpy()) != 1) + 1).tolist(),
        len(table),
    ]
    merged = merge_runs(
        [iter_run(start, end) for start, end in zip(run_bounds, run_bounds[1:])]
    )
    for batch_start in range(0, len(table), _ROWS_PER_BATCH):
        row_indices = [entry[-1] for entry in islice(merged, _ROWS_PER_BATCH)]
        ranks = pa.array(np.arange(len(row_indices)) + batch_start + 1)
        sorted_rows = table.select(["capture", "url_key"]).take(row_indices)
        yield from sorted_rows.append_column("rank", ranks).to_batches()
