"""Sequential, pure-Python reference implementation of ingestion, used to verify the Spark jobs."""

import json
import re
from collections import defaultdict
from decimal import Decimal

from pyspark.sql.types import IntegerType, StringType

from tourmart import routes


class InvalidMessageError(Exception):
    """Raised with the rejection reason when a message fails validation."""


def _reject_duplicate_keys(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated name")
    return dict(pairs)


def _reject_json_constant(constant):
    raise ValueError(constant)


_PARSER = json.JSONDecoder(
    object_pairs_hook=_reject_duplicate_keys,
    parse_constant=_reject_json_constant,
    parse_float=Decimal,
)


def decode(body):
    """Decode a message body and return the document and its number of JSON encoding layers."""
    try:
        value = body.decode()
    except UnicodeDecodeError:
        raise InvalidMessageError("invalid_utf8") from None
    for encoding_depth in range(1, 6):
        try:
            value = _PARSER.decode(value)
        except ValueError:
            raise InvalidMessageError("invalid_json") from None
        if isinstance(value, dict):
            if len({name.lower() for name in value}) < len(value):
                raise InvalidMessageError("invalid_json")
            return value, encoding_depth
        if not isinstance(value, str):
            break
    raise InvalidMessageError("not_object")


def kind(value):
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    return json_types.get(type(value), "number")


def text(value):
    if kind(value) == "number":
        digits = format(Decimal(value) or Decimal(0), "f")
        return digits.rstrip("0").rstrip(".") if "." in digits else digits
    return str(value).lower() if kind(value) == "boolean" else value


def clean_document(document, table):
    fields = dict(document)
    match table, document:
        case "providers", {"usuarios": {"id": account_id}} if account_id is not None:
            fields = {
                n: v for n, v in fields.items() if n not in ("usuarios", "usuarios_id")
            }
            fields["usuarios_id"] = account_id
        case "providers", {"usuarios": dict()}:
            del fields["usuarios"]
        case "searches" | "interests", {"intereses": [_, *_]}:
            fields |= {
                n: ",".join(map(str, v))
                for n, v in fields.items()
                if kind(v) == "array"
            }
    return {name: value for name, value in fields.items() if kind(value) != "null"}


def _coerce_value(value, data_type):
    if data_type == StringType():
        return text(value)
    if isinstance(value, str) and not re.fullmatch(" *[+-]?[0-9]+ *", value):
        raise InvalidMessageError("bad_type")
    limit = 2**31 if data_type == IntegerType() else 2**63
    if not -limit <= int(value) < limit:
        raise InvalidMessageError("bad_type")
    return int(value)


def to_change(message, route):
    """Validate a message and return its typed values by column name, preserving field order."""
    if route is None:
        raise InvalidMessageError("unknown_queue")
    fields = clean_document(decode(message["body"])[0], route.table)
    columns = {column.name.lower(): column for column in route.schema}
    if {"array", "object"} & set(map(kind, fields.values())):
        raise InvalidMessageError("non_scalar")
    if not {name.lower() for name in fields} <= set(columns):
        raise InvalidMessageError("unknown_column")
    column_values = [(columns[name.lower()], value) for name, value in fields.items()]
    return {
        column.name: _coerce_value(value, column.dataType)
        for column, value in column_values
    }


class ReferenceTable:
    """In-memory table that applies changes one at a time."""

    def __init__(self, columns, rows=()):
        self.columns = columns
        self.rows = []
        self._holders = defaultdict(set)
        for row in rows:
            self.apply(row, None)

    def apply(self, change, key):
        """Upsert the change on ``key``, or append it if there is no key, and return the outcome."""
        values = {
            name: change[name] for name in self.columns if change.get(name) is not None
        }
        matched_indices = list(self._holders[key, values[key]]) if key else []
        if not matched_indices:
            self.rows.append(dict.fromkeys(self.columns))
        for index in matched_indices or [len(self.rows) - 1]:
            for name, value in values.items():
                self._holders[name, self.rows[index][name]].discard(index)
                self._holders[name, value].add(index)
            self.rows[index] |= values
        if matched_indices:
            return "update" if len(values) > 1 else "noop"
        return "insert" if key else "append"


class ReferenceIngest:
    """Replay messages into ``tables``, recording ``outcomes`` and reject ``reasons`` by ``seq``."""

    def __init__(self, messages, initial_tables, route_list=routes.ROUTES):
        routes_by_queue = {route.queue: route for route in route_list}
        tables = {
            r.table: ReferenceTable(r.schema.names, initial_tables.get(r.table, ()))
            for r in route_list
        }
        self.outcomes = {}
        self.reasons = {}
        self.changes = {}
        for message in sorted(messages, key=lambda message: message["seq"]):
            seq, route = message["seq"], routes_by_queue.get(message["queue"])
            try:
                change = to_change(message, route)
            except InvalidMessageError as error:
                self.outcomes[seq], self.reasons[seq] = "reject", str(error)
                continue
            key = next((name for name in change if name in route.key_columns), None)
            self.changes[seq] = (key, change)
            self.outcomes[seq] = tables[route.table].apply(change, key)
        self.tables = {name: table.rows for name, table in tables.items()}
