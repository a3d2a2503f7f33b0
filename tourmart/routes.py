"""Queue-to-table routing, including each queue's cleaning steps and upsert keys."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql.types import DataType, StructField, StructType

from tourmart.functions.documents import hoist_field, join_lists, rename_field
from tourmart.schemas import TABLES, merge_schemas

Cleaner = Callable[[Column], Column]

# Lowercase names of the fields that can serve as a message's upsert key.
KEY_CANDIDATES = ("serviceid", "id", "_id", "idproveedor", "_idturista", "_idservicio")


@dataclass(frozen=True)
class Route:
    """A mapping from a source queue to its target table.

    By default, each message is matched on the first candidate key it contains, so the key depends
    on the producer's field order. Setting ``key`` matches all messages on that one column, which
    is both safer and cheaper.
    """

    queue: str
    table: str
    schema: StructType
    cleaners: tuple[Cleaner, ...] = ()
    key: str | None = None

    def __post_init__(self) -> None:
        if self.key is not None and self.key not in self.schema.names:
            raise ValueError(f"Key {self.key!r} is not a column of {self.table}")

    @property
    def key_columns(self) -> list[str]:
        """The candidate upsert key columns; empty for an append-only table."""
        if self.key:
            return [self.key]
        return [name for name in self.schema.names if name.lower() in KEY_CANDIDATES]

    def with_key(self, key: str) -> "Route":
        return replace(self, key=key)

    def with_columns(self, **columns: DataType) -> "Route":
        """Return a copy of this route with the given nullable columns added to its schema."""
        new_fields = [
            StructField(name, data_type) for name, data_type in columns.items()
        ]
        return self.fitted_to(StructType(new_fields))

    def fitted_to(self, stored_schema: StructType) -> "Route":
        """Return a copy of this route with a stored table's columns merged into its schema."""
        return replace(self, schema=merge_schemas(self.schema, stored_schema))


hoist_user_id = partial(
    hoist_field, parent="usuarios", child="id", target="usuarios_id"
)
join_interest_lists = partial(join_lists, trigger="intereses")
hoist_preference_id = partial(
    hoist_field,
    parent="preferencia",
    child="_idPreferencias",
    target="_idPreferencias",
    keep_null=True,
)
fix_link_id = partial(
    rename_field, old="_idTuristaXPreferencia", new="_idTuristaXPreferencias"
)


def _build_route(queue: str, table: str, *cleaners: Cleaner) -> Route:
    return Route(queue, table, TABLES[table], cleaners)


PROVIDERS = _build_route("queue_proveedor", "providers", hoist_user_id)
SERVICES = _build_route("queue_services", "services")
TOURISTS = _build_route("queue_turist", "tourists")
SEARCHES = _build_route(
    "my_queue_turistxpreferences_estadocivil", "searches", join_interest_lists
)
INTERESTS = _build_route(
    "my_queue_turistxpreferences", "interests", join_interest_lists
)
BOOKINGS = _build_route("queue_reservas", "bookings")

ROUTES = (PROVIDERS, SERVICES, TOURISTS, SEARCHES, INTERESTS, BOOKINGS)

# These two queues link services and tourists to preferences. They have no target table.
SERVICE_PREFERENCE_QUEUE = "queue_servicioxpreferencia"
TOURIST_PREFERENCE_QUEUE = "queue_turistaxpreferencia"
