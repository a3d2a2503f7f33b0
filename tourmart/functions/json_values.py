"""Strict JSON parsing, type inspection and type conversion.

Values are variants. Objects are represented as ``map<string, variant>`` because a variant sorts
its fields, and a message's key depends on the original field order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    from_json,
    get,
    greatest,
    is_variant_null,
    json_array_length,
    length,
    lit,
    ltrim,
    octet_length,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    schema_of_variant,
    transform_values,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

# Spark copies variants recursively and can overflow the stack before the parser's depth limit.
# To enforce MAX_DEPTH, inputs long enough to exceed it are validated inside extra nested arrays.
MAX_DEPTH = 500
_PARSER_MAX_DEPTH = 1000

_WHITE_SPACE = " \t\r\n"
_STRING_LITERAL_PATTERN = (
    rf'(?s)\A[{_WHITE_SPACE}]*+"(?:[^"\\]++|\\.)*+"[{_WHITE_SPACE}]*+\z'
)
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_STRING_OR_NUMBER_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'
_LONG_NUMBER_PATTERN = "[0-9](?:[eE][+-]?[0-9]|[0-9.]{38})"
_NUMBER_PATTERN = r"\A(-?)([0-9]++)\.?([0-9]*+)(?:[eE]([+-]?0*[0-9]{1,3}))?\z"
_PLAIN_DECIMAL_FORMAT = (
    "0." + "#" * 340
)  # Enough decimal places for the smallest double.


def is_quoted(text: Column) -> Column:
    """Check whether the text starts like a JSON string, without validating it."""
    return ltrim(text, lit(_WHITE_SPACE)).startswith('"')


def unquote(text: Column) -> Column:
    """Decode a JSON string literal. Return null unless the text is exactly one valid string."""
    return when(
        text.rlike(_STRING_LITERAL_PATTERN), try_parse_json(text).try_cast("string")
    )


# Spark's parsers ignore anything after the first value. To reject trailing content, parse the text
# once inside an object and once inside an array: no trailing content can continue or close both.
def _is_valid_field(text: Column) -> Column:
    padding_depth = when(
        octet_length(text) > 2 * MAX_DEPTH, _PARSER_MAX_DEPTH - MAX_DEPTH - 1
    ).otherwise(0)
    opening, closing = (repeat(lit(bracket), padding_depth) for bracket in "[]")
    return try_parse_json(
        concat(opening, lit('{"":'), text, lit("}"), closing)
    ).isNotNull()


def _wrap_in_array(text: Column) -> Column:
    return concat(lit("["), text, lit("]"))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value with no duplicate object keys."""
    return _is_valid_field(text) & json_array_length(_wrap_in_array(text)).isNotNull()


def parse_object(text: Column) -> Column:
    """Parse an object into a map in document order. Return null if invalid or not an object.

    Validation follows the same rules as ``is_json``.
    """
    items = from_json(_wrap_in_array(text), "array<map<string,variant>>")
    return when(_is_valid_field(text), get(items, 0))


def as_array(value: Column) -> Column:
    """Cast a variant to an array, or return null if it is not an array."""
    return value.try_cast("array<variant>")


def as_object(value: Column) -> Column:
    """Cast a variant to a map with unspecified key order, or return null if it is not an object."""
    return value.try_cast("map<string,variant>")


def is_nested(value: Column) -> Column:
    return _is_array(value) | _is_object(value)


def get_json_type(value: Column) -> Column:
    """Return the type: ``array``, ``object``, ``null``, ``string``, ``boolean`` or ``number``."""
    return (
        when(_is_array(value), "array")
        .when(_is_object(value), "object")
        .when(is_variant_null(value), "null")
        .when(_has_type(value, "STRING"), "string")
        .when(_has_type(value, "BOOLEAN"), "boolean")
        .when(value.isNotNull(), "number")
    )


def long_numbers(text: Column) -> Column:
    """Extract an object's numbers as plain decimal strings, keyed by field name.

    A variant rounds any number with an exponent or more than 38 digits to a double. Return null
    if no number is at risk of losing precision this way.
    """
    raw_values = from_json(
        regexp_replace(text, _STRING_OR_NUMBER_PATTERN, '"$1$2"'), "map<string,string>"
    )
    expanded_values = transform_values(
        raw_values, lambda _, number: _expand_scientific_notation(number)
    )
    return when(text.rlike(_LONG_NUMBER_PATTERN), expanded_values)


def _expand_scientific_notation(number: Column) -> Column:
    """Convert to plain decimal notation, leaving the number unchanged if it would be too long."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(number, _NUMBER_PATTERN, n) for n in range(1, 5)
    )
    point_position = length(integer_part) + coalesce(exponent.try_cast("int"), lit(0))
    zero = lit("0")
    padded = concat(
        repeat(zero, 1 - point_position),
        integer_part,
        fraction,
        repeat(zero, point_position),
    )
    decimal_text = overlay(padded, lit("."), greatest(point_position, lit(1)) + 1, 0)
    trimmed = regexp_replace(decimal_text, r"\A0+(?=[0-9])|\.?0*\z", "")
    signed = regexp_replace(concat(sign, trimmed), r"\A-0\z", "0")
    return when(integer_part != "", signed).otherwise(number)


def as_text(scalar: Column, long_number: Column) -> Column:
    """Convert a scalar to a string, with numbers in plain decimal notation and JSON null as null.

    ``long_number`` is the value's entry in ``long_numbers``, or null.
    """
    rounded = call_function(
        "format_number", scalar.try_cast("double"), lit(_PLAIN_DECIMAL_FORMAT)
    )
    decimal_text = coalesce(long_number, rounded)
    return when(_has_type(scalar, "DOUBLE"), decimal_text).otherwise(
        scalar.try_cast("string")
    )


def as_exact_integer(value: Column) -> Column:
    """Return the value as a bigint if it is an integer literal that fits in 64 bits, else null."""
    number = value.try_cast("bigint")
    return when(number.isNull(), None).when(_has_type(value, "BIGINT"), number)


def coerce(scalar: Column, data_type: DataType, long_number: Column) -> Column:
    """Cast a scalar to ``data_type``, returning null if it cannot be converted.

    Integral types accept numbers (truncated), booleans and digit strings. Strings accept any
    scalar, and dates accept only ``YYYY-MM-DD``. Fractional types accept only numbers, which are
    rounded half away from zero. Other types follow Spark's cast rules.
    """
    if isinstance(data_type, StringType):
        return as_text(scalar, long_number)
    converted = scalar.try_cast(data_type.simpleString())
    if isinstance(data_type, IntegralType):
        is_integer_text = scalar.try_cast("string").rlike(_INTEGER_PATTERN)
        return when(~_has_type(scalar, "STRING") | is_integer_text, converted)
    if isinstance(data_type, DateType):
        return when(scalar.try_cast("string").rlike(_DATE_PATTERN), converted)
    if isinstance(data_type, FractionalType):
        return when(
            ~_has_type(scalar, "STRING") & ~_has_type(scalar, "BOOLEAN"), converted
        )
    return converted


# Elements that cannot be cast to boolean become null, so these casts succeed for any element type.
def _is_array(value: Column) -> Column:
    return value.try_cast("array<boolean>").isNotNull()


def _is_object(value: Column) -> Column:
    return value.try_cast("map<string,boolean>").isNotNull()


def _has_type(scalar: Column, type_name: str) -> Column:
    """Check a scalar's type. Unsafe for objects: keys with unpaired surrogates fail the job."""
    return schema_of_variant(scalar) == type_name
