"""Validate JSON values against the subset of JSON Schema used to describe tool parameters."""

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    forall,
    length,
    lit,
    map_contains_key,
    map_entries,
    parse_json,
    size,
    to_json,
    when,
)

from tourmart.functions.json_values import as_array, as_object, get_json_type
from tourmart.llm.columns import let

_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "properties",
    "required",
    "additionalProperties",
    "items",
    "pattern",
}
# The lower-bound and upper-bound keywords for each JSON type.
_LIMIT_KEYWORDS_BY_TYPE = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
}


def conforms_to_schema(value: Column, schema: Mapping | bool) -> Column:
    """Return whether a variant conforms to the schema. Unsupported keywords raise ValueError."""
    if isinstance(schema, bool):
        return lit(schema)
    if unsupported := set(schema).difference(
        _ANNOTATION_KEYWORDS, _STRUCTURAL_KEYWORDS, *_LIMIT_KEYWORDS_BY_TYPE.values()
    ):
        raise ValueError(f"Unsupported JSON Schema keywords: {sorted(unsupported)}")
    return let(
        get_json_type(value),
        lambda json_type: reduce(
            operator.and_, _build_checks(value, json_type, schema)
        ),
    )


def _build_checks(
    value: Column, json_type: Column, schema: Mapping
) -> Iterator[Column]:
    number = value.try_cast("double")
    text = value.try_cast("string")
    yield json_type.isNotNull()
    if "type" in schema:
        allowed_types = (
            [schema["type"]]
            if isinstance(schema["type"], str)
            else list(schema["type"])
        )
        is_integer = (json_type == "number") & (number % 1 == 0)
        yield (
            json_type.isin(allowed_types) | is_integer
            if "integer" in allowed_types
            else json_type.isin(allowed_types)
        )
    if "enum" in schema:
        allowed_values = (
            to_json(parse_json(lit(json.dumps(option)))) for option in schema["enum"]
        )
        yield to_json(value).isin(*allowed_values)
    if "pattern" in schema:
        yield (json_type != "string") | text.rlike(schema["pattern"])
    if "items" in schema:
        yield (json_type != "array") | forall(
            as_array(value), lambda item: conforms_to_schema(item, schema["items"])
        )

    measures = {
        "number": number,
        "string": length(text),
        "array": size(as_array(value)),
    }
    for bounded_type, keywords in _LIMIT_KEYWORDS_BY_TYPE.items():
        for keyword, compare in zip(keywords, (operator.ge, operator.le)):
            if keyword in schema:
                yield (json_type != bounded_type) | compare(
                    measures[bounded_type], schema[keyword]
                )

    if schema.keys() & {"properties", "required", "additionalProperties"}:
        yield (json_type != "object") | let(
            as_object(value), lambda fields: _fields_conform(fields, schema)
        )


def _fields_conform(fields: Column, schema: Mapping) -> Column:
    def field_conforms(field: Column) -> Column:
        result = conforms_to_schema(
            field["value"], schema.get("additionalProperties", True)
        )
        for name, property_schema in schema.get("properties", {}).items():
            result = when(
                field["key"] == name,
                conforms_to_schema(field["value"], property_schema),
            ).otherwise(result)
        return result

    required_checks = (
        map_contains_key(fields, name) for name in schema.get("required", ())
    )
    return reduce(
        operator.and_, required_checks, forall(map_entries(fields), field_conforms)
    )
