"""A bookings star schema for ad hoc analysis without double counting.

The predefined reports count a booking once for every service row and tourist row it matches.
Here each dimension has one row per id, so joins never drop or duplicate a booking.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, lit

from tourmart.operators.joins import lookup_join
from tourmart.operators.ranking import top_per_group
from tourmart.plans.quality.duplicates import merge_profiles
from tourmart.plans.reports import provider
from tourmart.schemas import PROFILE_COLUMNS


class BookingMart(NamedTuple):
    booking_facts: DataFrame
    service_dimension: DataFrame
    provider_dimension: DataFrame
    tourist_dimension: DataFrame

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "BookingMart":
        """Build the mart, deduplicating services by keeping the lowest row id.

        Providers are deduplicated by ``provider.dashboard`` and tourists by ``merge_profiles``.
        """
        services = tables["services"]
        order = [asc_nulls_last(name) for name in ("id", "idProveedor", "serviceName")]
        unique_services = top_per_group(
            services.dropna(subset=["serviceid"]), ["serviceid"], order, 1
        )
        unique_providers = provider.dashboard(tables["providers"], services)
        return cls(
            tables["bookings"],
            unique_services.select("serviceid", "idProveedor", "serviceName"),
            unique_providers.select("idProveedor", "nombre_empresa"),
            merge_profiles(tables["tourists"]).select("idTurista", *PROFILE_COLUMNS),
        )

    def flattened(self) -> DataFrame:
        """Join each fact to its dimensions, flagging whether its service and tourist matched."""
        facts = self.booking_facts
        services = lookup_join(
            self.service_dimension, self.provider_dimension, "idProveedor", "left"
        )
        services = services.withColumnRenamed("serviceid", "_idServicio")
        tourists = self.tourist_dimension.withColumnRenamed("idTurista", "_idTurista")
        lookups_by_flag = {
            "service_known": (services, "_idServicio"),
            "tourist_known": (tourists, "_idTurista"),
        }
        joined = facts
        for flag, (dimension, join_key) in lookups_by_flag.items():
            joined = lookup_join(
                joined, dimension.withColumn(flag, lit(True)), join_key, "left", facts
            )
        dimension_cols = (
            "idProveedor",
            "serviceName",
            "nombre_empresa",
            *PROFILE_COLUMNS,
        )
        return joined.select(*facts.columns, *dimension_cols, *lookups_by_flag).fillna(
            False, list(lookups_by_flag)
        )
