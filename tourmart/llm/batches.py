"""Helpers for running vectorized Arrow and NumPy code on executors in size-limited batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import tourmart.llm

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 << 20
# Vectorized code needs tens of times its input size in working memory.
_SLICE_BYTES = 600 << 10

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(tourmart.llm)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(_ARROW_BATCH_BYTES))


def apply_arrow_udf(
    func: Callable[..., pa.Array | list], return_type: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` to ``inputs`` as a scalar Arrow UDF. It must return one value per row."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def cast_result(values: pa.Array | list) -> pa.Array:
        return (
            pa.array(values, arrow_type)
            if isinstance(values, list)
            else values.cast(arrow_type)
        )

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                cast_result(func(*batch_slice))
                for batch_slice in iter_batch_slices(arrays)
            ]
        )

    # The UDF is deterministic; the flag stops the optimizer from duplicating the call in filters.
    return arrow_udf(apply_in_slices, spark_type).asNondeterministic()(*inputs)


def iter_batch_slices(arrays: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    """Split equal-length arrays until each slice fits in ``_SLICE_BYTES`` or has a single row."""
    midpoint = len(arrays[0]) // 2
    if not midpoint or sum(array.nbytes for array in arrays) <= _SLICE_BYTES:
        yield arrays
    else:
        yield from iter_batch_slices([array[:midpoint] for array in arrays])
        yield from iter_batch_slices([array[midpoint:] for array in arrays])


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_values_by_row(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), values
    )


def each_list(lists: pa.ListArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each row in a numeric list array."""
    values = lists.values.to_numpy()
    offsets = lists.offsets.to_pylist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize the slices between offsets to binary, which Spark moves much faster than arrays."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_lists(packed_rows: pa.BinaryArray, dtype: np.dtype) -> pa.ListArray:
    """Deserialize the output of ``pack_lists`` into lists of numbers or records."""
    row_bytes = packed_rows.to_pylist()
    values = np.frombuffer(b"".join(row_bytes), dtype)
    if dtype.names:
        values = to_struct_array(**{name: values[name].copy() for name in dtype.names})
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, row_bytes)]) // dtype.itemsize, values
    )
