"""Cleaning steps for a decoded message, a ``map<string, variant>`` in document order.

Field names are case-sensitive. Setting a field moves it to the end of the map.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    create_map,
    initcap,
    is_variant_null,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    parse_json,
    transform,
    transform_values,
    when,
)

from tourmart.functions.json_values import as_array, as_object, get_json_type


def _drop_fields(document: Column, *names: str) -> Column:
    return map_filter(document, lambda name, _: ~name.isin(*names))


def _replace_field(document: Column, old: str, new: str, value: Column) -> Column:
    return map_concat(_drop_fields(document, old, new), create_map(lit(new), value))


def hoist_field(
    document: Column, *, parent: str, child: str, target: str, keep_null: bool = False
) -> Column:
    """If ``parent`` is an object, drop it and promote its ``child`` to top-level ``target``.

    A null child overwrites ``target`` only if ``keep_null`` is set. A missing child never does.
    """
    parent_fields = as_object(document[parent])
    child_value = coalesce(parent_fields[child], parse_json(lit("null")))
    should_hoist = (
        map_contains_key(parent_fields, child)
        if keep_null
        else ~is_variant_null(child_value)
    )
    flattened = when(
        should_hoist, _replace_field(document, parent, target, child_value)
    ).otherwise(_drop_fields(document, parent))
    return when(parent_fields.isNotNull(), flattened).otherwise(document)


def rename_field(document: Column, *, old: str, new: str) -> Column:
    """Rename a field, even if it is null, overwriting any existing field with the new name."""
    renamed = _replace_field(document, old, new, document[old])
    return when(map_contains_key(document, old), renamed).otherwise(document)


def join_lists(document: Column, *, trigger: str) -> Column:
    """Convert all top-level arrays to comma-separated strings if ``trigger`` is a non-empty array.

    Order and duplicates are preserved. Null, true and false are formatted as ``None``, ``True``
    and ``False`` for consistency with existing rows.
    """

    def format_item(item: Column) -> Column:
        text = item.try_cast("string")
        is_boolean = text.isin("true", "false") & (get_json_type(item) == "boolean")
        return when(is_boolean, initcap(text)).otherwise(text)

    def join_items(_: Column, value: Column) -> Column:
        text = array_join(transform(as_array(value), format_item), ",", "None")
        return coalesce(text.cast("variant"), value)

    has_items = array_size(as_array(document[trigger])) > 0
    return when(has_items, transform_values(document, join_items)).otherwise(document)


def drop_null_fields(document: Column) -> Column:
    """Drop null fields, which mean "not supplied". Keep zero, false and empty strings."""
    return map_filter(document, lambda _, value: ~is_variant_null(value))
