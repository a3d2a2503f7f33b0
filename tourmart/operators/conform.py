"""Conform cleaned messages to the schemas of their target tables."""

import json
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    exists,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    map_keys,
    map_values,
    reverse,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tourmart.functions import json_values
from tourmart.routes import Route


def conform_to_schema(messages: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Conform each ``document`` to its queue's table schema, matching names case-insensitively.

    Adds these columns:

    - ``misfit``: ``non_scalar``, ``unknown_column`` or ``bad_type`` if a field cannot be stored;
    - one struct column per table, named after it, with the typed values of that table's messages;
    - ``supplied``: the number of fields in the document;
    - ``key_name``: the first key column present, in document order.
    """
    for projection in _build_projections(tuple(routes)):
        messages = messages.withColumns(projection)
    return messages.drop("_numbers", "_cells")


# Cached because every micro-batch uses the same routes and building these takes many JVM calls.
@lru_cache
def _build_projections(routes: tuple[Route, ...]) -> list[dict[str, Column]]:
    catalog = _ColumnCatalog(routes)
    names = map_keys("document")
    values = map_values("document")
    fields = map_entries("document")
    indexes = col("_numbers")
    cells = col("_cells")
    all_scalar = ~exists(values, json_values.is_nested)
    schema_error = (
        when(cells.isNull(), "non_scalar")
        .when(exists(indexes, lambda index: index.isNull()), "unknown_column")
        .when(exists(cells, catalog.is_empty), "bad_type")
    )
    typed_rows = {
        route.table: catalog.typed_row(route, indexes, cells) for route in routes
    }
    return [
        {"_numbers": transform(names, catalog.number_of), "supplied": size(names)},
        {"_cells": when(all_scalar, zip_with(indexes, fields, catalog.cell))},
        {"misfit": schema_error, "key_name": catalog.first_key(indexes)} | typed_rows,
    ]


class _ColumnCatalog:
    """A flat, indexed list of the columns of all routes.

    Each field is resolved and cast only once, so neither the per-message cost nor the query plan
    size is multiplied by the number of tables.
    """

    def __init__(self, routes: Sequence[Route]) -> None:
        self._columns = [(route, column) for route in routes for column in route.schema]
        self._types = list(
            dict.fromkeys(column.dataType for _, column in self._columns)
        )
        self._type_indexes = [
            self._types.index(column.dataType) for _, column in self._columns
        ]

    def number_of(self, name: Column) -> Column:
        """Return the column index for a field name on the message's queue, or null if unknown."""
        by_queue: dict[str, dict[str, int]] = {}
        for index, (route, column) in enumerate(self._columns):
            by_queue.setdefault(route.queue, {})[column.name.lower()] = index
        return _typed_literal(by_queue, "map<string, map<string, int>>")[col("queue")][
            lower(name)
        ]

    def cell(self, index: Column, field: Column) -> Column:
        """Build a struct with one field per type, setting the column's if the cast succeeds."""
        type_index = _typed_literal(self._type_indexes, "array<int>")[index]
        scalar = field["value"]
        digits = col("long_numbers")[field["key"]]
        coerced = enumerate(
            json_values.coerce(scalar, dtype, digits) for dtype in self._types
        )
        return struct(
            *(when(type_index == i, value).alias(f"as_{i}") for i, value in coerced)
        )

    def is_empty(self, cell: Column) -> Column:
        all_null = lit(True)
        for index in range(len(self._types)):
            all_null &= cell[f"as_{index}"].isNull()
        return all_null

    def first_key(self, indexes: Column) -> Column:
        names = [
            c.name if c.name in route.key_columns else None
            for route, c in self._columns
        ]
        key_names = _typed_literal(names, "array<string>")
        return key_names[
            get(F.filter(indexes, lambda index: key_names[index].isNotNull()), 0)
        ]

    def typed_row(self, route: Route, indexes: Column, cells: Column) -> Column:
        """Build the struct of typed values for a route's table.

        If a hoisted id and another field have names that differ only in case, the last is used.
        """
        values = []
        for index, (column_route, column) in enumerate(self._columns):
            if column_route is route:
                last = get(
                    cells, size(indexes) - array_position(reverse(indexes), index)
                )
                values.append(
                    last[f"as_{self._type_indexes[index]}"].alias(column.name)
                )
        return when(col("queue") == route.queue, struct(*values))


def _typed_literal(value: dict | list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
