"""Declared schemas of the marketplace's tables and feeds.

Column names are Spanish because producers and dashboards depend on them: *proveedor* is provider,
*servicio* service, *turista* tourist, *reserva* booking, *estado* state, *estadoCivil* marital
status, *genero* gender, *pais* country, *intereses* interests and *nombre_empresa* company name.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def merge_schemas(declared: StructType, stored: StructType) -> StructType:
    """Return the declared columns followed by any that exist only in the stored schema."""
    declared_names = {name.lower() for name in declared.names}
    extra_fields = (
        StructField(c.name, c.dataType)
        for c in stored
        if c.name.lower() not in declared_names
    )
    return StructType([*declared, *extra_fields])


# These tables have no constraints: all columns are nullable, and duplicate ids and rows can occur.
TABLES = {
    "providers": _build_schema(
        id=_ID, idProveedor=_ID, nombre_empresa=_TEXT, usuarios_id=_ID
    ),
    "services": _build_schema(
        id=_ID, serviceid=_ID, idProveedor=_ID, serviceName=_TEXT, estado=_INT
    ),
    "tourists": _build_schema(
        idTurista=_ID, genero=_TEXT, pais=_TEXT, estadoCivil=_TEXT
    ),
    "searches": _build_schema(genero=_TEXT, estadoCivil=_TEXT, intereses=_TEXT),
    "interests": _build_schema(pais=_TEXT, intereses=_TEXT),
    "bookings": _build_schema(id=_ID, _idServicio=_ID, _idTurista=_ID, estado=_TEXT),
}

_MESSAGES = _build_schema(
    seq=_ID, queue=_TEXT, body=BinaryType(), received_at=_TIME, sent_at=_TIME
)

# ``seq`` is the arrival order. It is unique in messages; patches that share one are duplicates.
FEEDS = {
    "messages": _MESSAGES,
    "interleaved_messages": _MESSAGES,
    "service_patches": _build_schema(
        seq=_ID,
        serviceid=_ID,
        idProveedor=_ID,
        serviceName=_TEXT,
        estado=_INT,
        sent_at=_TIME,
    ),
    "booking_patches": _build_schema(
        seq=_ID, id=_ID, _idServicio=_ID, _idTurista=_ID, estado=_TEXT, sent_at=_TIME
    ),
    "report_requests": _build_schema(
        request_id=_ID, requested_at=_TIME, route=_TEXT, idProveedor=_TEXT
    ),
}

# Free-text guest forms, and the staff-maintained lookup table that maps their values to labels.
DESK_TABLES = {
    "guest_forms": _build_schema(
        form_id=_ID, genero=_TEXT, pais=_TEXT, estadoCivil=_TEXT, estado=_TEXT
    ),
    "category_aliases": _build_schema(
        alias_id=_ID, category=_TEXT, label=_TEXT, alias=_TEXT
    ),
}

SCHEMAS = TABLES | FEEDS | DESK_TABLES

# Values of services.estado. Other values occur and count as neither active nor inactive.
ACTIVE, INACTIVE = 1, 0

# Values of bookings.estado after lowercasing and trimming.
PENDING = "pendiente"
CONFIRMED = "confirmada"
COMPLETED = "completada"
CANCELLED = "cancelada"

# Demographic columns of the tourists table.
PROFILE_COLUMNS = ("genero", "pais", "estadoCivil")

# Columns that a patch can set, besides its service or booking id.
SERVICE_VALUES = ("idProveedor", "serviceName", "estado")
BOOKING_VALUES = ("_idServicio", "_idTurista", "estado")

# A booking patch is matched on the first of these keys that it contains.
BOOKING_KEYS = ("id", "_idServicio", "_idTurista")
