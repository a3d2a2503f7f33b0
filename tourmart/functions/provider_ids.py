"""Provider ID parsing and validation. A valid ID is any non-zero 64-bit integer."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_extract

PROVIDER_ID_ERROR = "idProveedor es requerido"

_INTEGER_ARGUMENT_PATTERN = r"\s*([+-]?[0-9]+)\s*"


def is_provider_id(column: str = "idProveedor") -> Column:
    """Return a predicate that filters out null and zero IDs. Negative IDs are allowed."""
    return col(column) != 0


def parse_integer_argument(text: Column | str) -> Column:
    """Parse a request argument as a signed 64-bit integer, returning null if it is invalid."""
    return regexp_extract(text, rf"(?U)\A{_INTEGER_ARGUMENT_PATTERN}\z", 1).try_cast(
        "bigint"
    )


def require_provider_id(argument: int | str | None) -> int:
    """Parse a single argument as a provider ID, raising ``ValueError`` if it is invalid."""
    match = re.fullmatch(_INTEGER_ARGUMENT_PATTERN, str(argument))
    provider_id = int(match[1]) if match else 0
    if provider_id == 0 or not -(2**63) <= provider_id < 2**63:
        raise ValueError(f"{PROVIDER_ID_ERROR}: got {argument!r}")
    return provider_id
