"""Skew-tolerant running aggregates and as-of joins over an ordered log.

A window partitioned by key sends all rows of a hot key to one task. To avoid this, the log is also
partitioned into time slices: the window runs per key and slice, and its result is combined with
the partial aggregates of the other slices.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
)

from tourmart.functions.search import count_at_or_below, integer_array
from tourmart.operators.joins import lookup_join
from tourmart.operators.sizing import has_small_input, rows_per_task
from tourmart.sources.scratch import materialize

Aggregate = Callable[[Column | str], Column]

# Sentinels before and after all real positions, with headroom for range frame offsets of +/-1.
START, END = -(2**63 - 2), 2**63 - 2

# Above this many slices, the intervals between quantiles are subdivided evenly.
_MAX_QUANTILES = 2_000

# Null-safe functions for merging two partial results of each supported aggregate.
_COMBINE = {F.max: greatest, F.min: least, F.sum: lambda a, b: coalesce(a + b, a, b)}


@dataclass(frozen=True)
class RunningAggregate:
    """``F.max``, ``F.min`` or ``F.sum`` of a value over rows preceding or following a position."""

    aggregate: Aggregate
    value: Column | str
    looks_back: bool
    inclusive: bool

    def over(self, keys: Sequence[str], order_col: str) -> Column:
        order_by = asc(order_col) if self.looks_back else desc(order_col)
        window = Window.partitionBy(*keys).orderBy(order_by)
        frame = window.rangeBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.aggregate(self.value).over(frame)


def up_to(aggregate: Aggregate, value: Column | str) -> RunningAggregate:
    """Aggregate over the rows at or before the current position."""
    return RunningAggregate(aggregate, value, looks_back=True, inclusive=True)


def before(aggregate: Aggregate, value: Column | str) -> RunningAggregate:
    """Aggregate over the rows strictly before the current position."""
    return RunningAggregate(aggregate, value, looks_back=True, inclusive=False)


def onward(aggregate: Aggregate, value: Column | str) -> RunningAggregate:
    """Aggregate over the rows at or after the current position."""
    return RunningAggregate(aggregate, value, looks_back=False, inclusive=True)


def after(aggregate: Aggregate, value: Column | str) -> RunningAggregate:
    """Aggregate over the rows strictly after the current position."""
    return RunningAggregate(aggregate, value, looks_back=False, inclusive=False)


@dataclass(frozen=True)
class Timeline:
    """Range partitioning of a log by ``seq``, with ``pieces`` slices between adjacent ``cuts``.

    ``cuts`` is None if the log fits in one task.
    """

    cuts: Sequence[int] | None
    pieces: int = 1

    @classmethod
    def of(cls, log: DataFrame) -> "Timeline":
        """Compute slice boundaries for a log, balancing slice size against slice count.

        Boundaries are quantiles, so dense ranges get proportionally more slices.
        """
        if has_small_input(log):
            return cls(None)
        num_rows = log.count()
        num_slices = math.ceil(
            num_rows / max(rows_per_task(log.sparkSession), math.isqrt(num_rows))
        )
        if num_slices <= 1:
            return cls(None)
        num_quantiles = min(num_slices, _MAX_QUANTILES)
        percentiles = from_json(
            lit(str([n / num_quantiles for n in range(num_quantiles + 1)])),
            "array<double>",
        )
        boundaries = log.agg(percentile_approx("seq", percentiles)).first()[0]
        return cls(sorted(set(boundaries)), math.ceil(num_slices / num_quantiles))

    def slice_of(self, position: Column) -> Column:
        """Return the slice index, which is monotonically non-decreasing in ``position``."""
        range_index = count_at_or_below(self.cuts, position)
        if self.pieces == 1:
            return range_index
        lower, upper = (
            get(integer_array(self.cuts), range_index - n).cast("double")
            for n in (1, 0)
        )
        offset = floor(self.pieces * try_divide(position - lower, upper - lower))
        return range_index * self.pieces + coalesce(offset, lit(0))

    def scan(
        self,
        df: DataFrame,
        keys: Sequence[str],
        aggs: Mapping[str, RunningAggregate],
        at: str = "seq",
    ) -> DataFrame:
        """Add a column for each running aggregate in ``aggs``, computed per non-null key."""
        if self.cuts is None:
            return df.withColumns(
                {name: agg.over(keys, at) for name, agg in aggs.items()}
            )

        df = materialize(df, "scan-input")
        sliced = df.withColumn("_slice", self.slice_of(col(at)))
        partition_cols = [*keys, "_slice"]
        cross_slice_aggs = (
            sliced.groupBy(*partition_cols)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
            .select(
                *partition_cols,
                struct(
                    *(
                        replace(agg, value=name, inclusive=False)
                        .over(keys, "_slice")
                        .alias(name)
                        for name, agg in aggs.items()
                    )
                ).alias("_carried"),
            )
        )
        combined = {
            name: _COMBINE[agg.aggregate](
                col("_carried")[name], agg.over(partition_cols, at)
            )
            for name, agg in aggs.items()
        }
        return (
            sliced.join(cross_slice_aggs, partition_cols)
            .withColumns(combined)
            .drop("_slice", "_carried")
        )

    def as_of(
        self,
        probes: DataFrame,
        events: DataFrame,
        keys: Sequence[str],
        aggs: Mapping[str, RunningAggregate],
        at: str = "seq",
    ) -> DataFrame:
        """Add ``aggs`` over same-key ``events`` to each probe row, as of its position ``at``.

        Probes and events are unioned and sorted, so cost scales with the sum of their sizes rather
        than the product.
        """
        event_values = events.select(
            *keys,
            col("seq").alias(at),
            *(_to_column(agg.value).alias(name) for name, agg in aggs.items()),
        )
        aliased_aggs = {name: replace(agg, value=name) for name, agg in aggs.items()}

        def add_aggregates(probe_df: DataFrame) -> DataFrame:
            combined = probe_df.withColumn("_asks", lit(True)).unionByName(
                event_values, True
            )
            return (
                self.scan(combined, keys, aliased_aggs, at)
                .filter("_asks")
                .drop("_asks")
            )

        if self.cuts is None:
            return add_aggregates(probes)
        # Slicing cannot split probes at the same position, so deduplicate by key and position.
        probes = materialize(probes, "probes")
        positions = probes.select(*keys, at).dropna().distinct()
        return lookup_join(probes, add_aggregates(positions), [*keys, at], "left")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
