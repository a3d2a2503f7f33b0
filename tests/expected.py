"""Expected ingest results for a table directory, computed by the sequential reference model."""

from collections import Counter
from functools import cache

from tests import one_by_one
from tests.support import load
from tourmart.routes import ROUTES
from tourmart.schemas import TABLES


@cache
def expected(tables_dir, from_empty=False, route_list=ROUTES):
    initial_tables = (
        {} if from_empty else {name: load(tables_dir, name) for name in TABLES}
    )
    return one_by_one.ReferenceIngest(
        load(tables_dir, "messages"), initial_tables, route_list
    )


def read_decoded_messages(tables_dir, *queues):
    """Yield ``seq``, queue, document and encoding layers for each decodable message."""
    for message in load(tables_dir, "messages"):
        if not queues or message["queue"] in queues:
            try:
                yield message["seq"], message["queue"], *one_by_one.decode(
                    message["body"]
                )
            except one_by_one.InvalidMessageError:
                continue


def expected_audit(tables_dir, model):
    counts = Counter(
        (m["queue"], model.outcomes[m["seq"]]) for m in load(tables_dir, "messages")
    )
    return [(*group, total) for group, total in counts.items()]


def expected_rejects(tables_dir, model):
    rejected_messages = [
        m for m in load(tables_dir, "messages") if m["seq"] in model.reasons
    ]
    return [
        (m["seq"], m["queue"], m["body"], model.reasons[m["seq"]])
        for m in rejected_messages
    ]


def union_table_rows(tables, columns):
    for name, table in tables.items():
        for row in table:
            state = None if row.get("estado") is None else str(row["estado"])
            yield tuple(map((row | {"table_name": name, "estado": state}).get, columns))
