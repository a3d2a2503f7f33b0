"""Binary search over a sorted array of constants."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def integer_array(numbers: Sequence[int]) -> Column:
    """Build a constant bigint array, sent to the JVM in one call regardless of its length."""
    return from_json(lit(json.dumps(list(numbers))), "array<bigint>")


def count_at_or_below(sorted_numbers: Sequence[int], value: Column) -> Column:
    """Count the numbers less than or equal to ``value`` by binary search. Return 0 for null."""
    numbers = integer_array(sorted_numbers)
    strides = lit([1 << bit for bit in range(len(sorted_numbers).bit_length(), -1, -1)])
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(numbers, acc + stride - 1) <= value, acc + stride
        ).otherwise(acc),
    )
