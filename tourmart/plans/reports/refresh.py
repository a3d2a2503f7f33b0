"""Incremental refresh of booking counts by provider and status, avoiding a full recount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, inline, lit, struct

from tourmart.functions.stamps import value_with_seq
from tourmart.operators.joins import lookup_join
from tourmart.operators.reshape import union_all
from tourmart.operators.upsert.single_key import find_unmatched_changes
from tourmart.plans.reports import provider
from tourmart.sources.outputs import OutputFolder
from tourmart.sources.scratch import materialize, scratch_scope

_COUNT_KEY_COLUMNS = ("_idServicio", "estado")


class StatusReport:
    """A published ``report`` over a snapshot of bookings and services plus all applied patches.

    Bookings are never rewritten. A ledger stored with the report records patched values and their
    sequence numbers. The highest sequence number wins, so late or replayed batches are safe.
    """

    def __init__(
        self, output: OutputFolder, bookings: DataFrame, services: DataFrame
    ) -> None:
        self._output = output
        self._bookings = bookings
        self._services = services

    def read(self) -> DataFrame:
        return self._output.read("report")

    def recount(self) -> None:
        """Rebuild and publish the report from the stored bookings, discarding all patches."""
        empty_patches = self._bookings.limit(0).withColumn("seq", lit(0).cast("bigint"))
        report = provider.count_bookings_by(self._services, self._bookings, "estado")
        self._output.publish(
            {"report": report, "ledger": _aggregate_latest_patches(empty_patches)}
        )

    def apply(self, patches: DataFrame) -> None:
        """Incrementally update the published counts from ``patches``, matched on booking id."""
        with scratch_scope(self._output.spark):
            versions = materialize(
                self._with_earlier(_aggregate_latest_patches(patches)), "instalment"
            )
            service_owners = provider.owners(self._services)
            deltas = provider.aggregate_by_provider(
                self._moves(versions), service_owners, "estado"
            )
            report = (
                union_all([self.read(), deltas])
                .groupBy("idProveedor", "estado")
                .agg(F.sum("total").alias("total"))
                .filter(col("total") != 0)
            )
            ledger = versions.select("id", *_COUNT_KEY_COLUMNS)
            self._output.publish(replace={"report": report}, append={"ledger": ledger})

    def _with_earlier(self, incoming: DataFrame) -> DataFrame:
        previous_values = (
            F.max(name).alias(f"earlier_{name}") for name in _COUNT_KEY_COLUMNS
        )
        entries = lookup_join(
            self._output.read("ledger"), incoming.select("id"), "id", "left_semi"
        )
        return incoming.join(entries.groupBy("id").agg(*previous_values), "id", "left")

    def _moves(self, versions: DataFrame) -> DataFrame:
        """Compute the signed delta of ``total`` per service and status."""
        stored = self._bookings.select(
            "id", struct(*_COUNT_KEY_COLUMNS).alias("stored")
        )

        # A new booking has no previous service, so its negative delta matches no provider.
        def build_delta(sign: int, versioned_values: dict[str, Column]) -> Column:
            values = (
                coalesce(versioned_values[n]["value"], f"stored.{n}").alias(n)
                for n in _COUNT_KEY_COLUMNS
            )
            return struct(*values, lit(sign).alias("total"))

        decrement = build_delta(
            -1, {name: col(f"earlier_{name}") for name in _COUNT_KEY_COLUMNS}
        )
        increment = build_delta(
            +1, {name: greatest(f"earlier_{name}", name) for name in _COUNT_KEY_COLUMNS}
        )
        return (
            union_all(
                [
                    lookup_join(stored, versions, "id"),
                    find_unmatched_changes(stored, versions, "id"),
                ]
            )
            .select(inline(array(decrement, increment)))
            .groupBy(*_COUNT_KEY_COLUMNS)
            .agg(F.sum("total").alias("total"))
        )


def _aggregate_latest_patches(patches: DataFrame) -> DataFrame:
    latest_values = (
        F.max(value_with_seq(name)).alias(name) for name in _COUNT_KEY_COLUMNS
    )
    return patches.filter(col("id").isNotNull()).groupBy("id").agg(*latest_values)
