"""Upsert a log of partial changes into a table, as if they were applied sequentially.

A change has a ``seq`` and any of the table's columns; null means "not supplied". In ``seq`` order:

- all rows matching the change's key are updated with its values, and nulls never overwrite;
- if no row matches, or the change has no key, it is inserted as a new row;
- rows are never deleted.

Changes with the same ``seq`` are duplicates and are applied once. Use ``upsert`` when all changes
have the same key column, and ``upsert_mixed_keys`` when each change specifies its own.
"""

from tourmart.operators.upsert.mixed_keys import first_supplied_key, upsert_mixed_keys
from tourmart.operators.upsert.single_key import Upserted, net_changes, outcome, upsert

__all__ = [
    "Upserted",
    "first_supplied_key",
    "net_changes",
    "outcome",
    "upsert",
    "upsert_mixed_keys",
]
