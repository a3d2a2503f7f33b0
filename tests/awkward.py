"""Small tables sampled from a few edge-case values to produce many nulls, ties and duplicates.

All data is synthetic, including the malformed message bodies.
"""

import json
import random
from datetime import timedelta

from tests.support import BASE_TIMESTAMP
from tourmart import routes

PROVIDER_IDS = [None, 0, -4, 1, 2, 3, 3, 3, 5, 8, 2**63 - 1]
SERVICE_IDS = [None, -1, 0, 100, 100, 100, 100, *range(1, 12)]
TOURIST_IDS = [None, 7, 7, 7, 7, *range(1, 20)]
NAMES = [
    None,
    "",
    " ",
    "Sol",
    "sol ",
    "Sal",
    "So",
    "Sól",
    "So\u0301l",
    "S",
    "s🌋",
    "\uffff",
    "🌋",
]
NAMES += ['a "b",\nc\\', "Sin nombre", "null", "x" * 400, "x" * 200 + "y" + "x" * 199]
GENDERS = [None, "", "F", "f", "M", "M "]
COUNTRIES = [
    None,
    "",
    "Perú",
    "PERU",
    "Peru\u0301",
    "Perú ",
    "España",
    "Espana",
    "Ελλάς",
    "ΕΛΛΑΣ",
]
MARITAL_STATUSES = [None, "", "soltero", "casado", "Casado"]
SERVICE_STATES = [None, 0, 1, 1, 1, 2]
BOOKING_STATES = [
    None,
    "",
    "pendiente",
    " Pendiente",
    "confirmada",
    "cancelada",
    "CANCELADA ",
]
ITEMS = ["", " ", "spa", "Spa ", "yoga", "surf", "café", "cafe", "None", "7"]
REQUEST_ARGUMENTS = [
    None,
    "",
    "0",
    "-0",
    "3",
    "+3",
    "003",
    " 3 ",
    "\t5\n",
    "-4",
    "99",
    "1.0",
    "1e3",
    "٣",
]
REQUEST_ARGUMENTS += ["3 3", "1_0", str(2**63 - 1), str(2**63)]
REQUEST_ROUTES = [
    "/api/dashboard-proveedor",
    "/api/dashboard-proveedor/",
    "/api/proveedor/total-reservas",
    "/api/proveedor/lista-servicios",
    "/api/proveedores",
]

VALUES_BY_FIELD = {
    "id": [None, *range(-2, 30)],
    "idProveedor": PROVIDER_IDS,
    "nombre_empresa": NAMES,
    "usuarios_id": [None, None, *range(40)],
    "serviceid": SERVICE_IDS,
    "serviceName": NAMES,
    "idTurista": TOURIST_IDS,
    "genero": GENDERS,
    "pais": COUNTRIES,
    "estadoCivil": MARITAL_STATUSES,
    "_idServicio": SERVICE_IDS + [55],
    "_idTurista": TOURIST_IDS + [77],
}

MALFORMED_BODIES = [
    b"",
    b"\xff",
    b"{",
    b"[]",
    b"7",
    b"null",
    b'"x"',
    b"{} {}",
    b'{"id":1,"ID":2}',
]
MISTYPED_VALUES = [
    True,
    False,
    " +07 ",
    "abc",
    2.5,
    2**40,
    2**70,
    [],
    ["a", None, True, 7],
    {"id": 4},
]


def tables(seed=0):
    rng = random.Random(seed)

    def sample_value(table, column):
        if column == "estado":
            return rng.choice(SERVICE_STATES if table == "services" else BOOKING_STATES)
        if column == "intereses":
            return rng.choice(
                [None, *[",".join(rng.choices(ITEMS, k=rng.randrange(6)))] * 9]
            )
        return rng.choice(VALUES_BY_FIELD[column])

    def make_row(route, field_probability=1.0):
        return {
            c: sample_value(route.table, c)
            for c in route.schema.names
            if rng.random() < field_probability
        }

    def sample_timestamp(step, num_steps):
        return (
            BASE_TIMESTAMP
            + rng.randrange(num_steps) * step
            + rng.choice([0, 0, 1]) * timedelta.resolution
        )

    def sample_sent_at():
        return rng.choice([None, *[sample_timestamp(timedelta(hours=24), 6)] * 9])

    def make_patches(route, count):
        patches = [
            make_row(route, 0.7) | {"seq": 5 * n - 20, "sent_at": sample_sent_at()}
            for n in range(count)
        ]
        return rng.sample(patches + patches[::9], count + len(patches[::9]))

    def make_message(seq):
        route = rng.choice(routes.ROUTES)
        queue, fields = route.queue, make_row(route, 0.7)
        # Rotate the leading key column of keyed messages every 150 sequence numbers.
        if route.key_columns and rng.random() < 0.9:
            key = route.key_columns[seq // 150 % len(route.key_columns)]
            fields = {key: None} | fields | {key: sample_value(route.table, key) or 40}
        else:
            fields = {
                name: v for name, v in fields.items() if name not in route.key_columns
            }
        if isinstance(fields.get("intereses"), str) and rng.random() < 0.8:
            fields["intereses"] = fields["intereses"].split(",")
        if "usuarios_id" in fields:
            fields["usuarios"] = {"id": sample_value("providers", "usuarios_id")}
        if rng.random() < 0.25:
            fields[rng.choice([*fields, "canal", "Revision"])] = rng.choice(
                MISTYPED_VALUES
            )
        if rng.random() < 0.1:
            fields = {name.upper(): v for name, v in fields.items()}
        if rng.random() < 0.2:
            queue, fields = make_preference_link()
        body = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        for _ in range(rng.choice([0, 0, 0, 0, 1, 1, 2, 4, 5])):
            body = json.dumps(body)
        body = rng.choice(MALFORMED_BODIES) if rng.random() < 0.1 else body.encode()
        received_at = sample_timestamp(timedelta(minutes=30), 60)
        lag = rng.choice([None, -5, 0, 60, 60.000001, 4000])
        return (
            seq,
            queue,
            body,
            received_at,
            None if lag is None else received_at - timedelta(0, lag),
        )

    def make_preference_link():
        preference_id = rng.choice([None, 1, 2, 3, "2", 2.0, 2**70])
        fields = {
            "_idServicio": sample_value("bookings", "_idServicio"),
            "_idTurista": sample_value("bookings", "_idTurista"),
            "_idPreferencias": rng.choice([1, 2, 4]),
            "preferencia": rng.choice(
                [None, "spa", {}, *[{"_idPreferencias": preference_id}] * 3]
            ),
            "_idTuristaXPreferencia": rng.choice([None, 8]),
            "_idTuristaXPreferencias": 9,
        }
        queues = [routes.SERVICE_PREFERENCE_QUEUE, routes.TOURIST_PREFERENCE_QUEUE]
        sampled_fields = {name: v for name, v in fields.items() if rng.random() < 0.8}
        return rng.choice([*queues * 4, "QUEUE_SERVICES"]), sampled_fields

    def make_request(index):
        requested_at = sample_timestamp(timedelta(minutes=15), 60)
        return (
            index,
            requested_at,
            rng.choice(REQUEST_ROUTES),
            rng.choice(REQUEST_ARGUMENTS),
        )

    row_counts = {"providers": 25, "services": 30, "tourists": 40, "bookings": 250}
    rows_by_table = {
        r.table: [make_row(r) for _ in range(row_counts.get(r.table, 120))]
        for r in routes.ROUTES
    }
    rows_by_table = {
        name: rows + rows[:3] + [{}] for name, rows in rows_by_table.items()
    }
    provider_chain = [
        {"idProveedor": 60 + n // 2, "usuarios_id": 90 + (n + 1) // 2}
        for n in range(24)
    ]
    rows_by_table["providers"] += provider_chain
    rows_by_table["services"] += [
        {"serviceid": 70 + n, "idProveedor": 44, "estado": 1} for n in range(3)
    ]
    rows_by_table["bookings"] += [
        {"_idServicio": 70, "estado": " Cancelada"},
        {"_idServicio": 71},
    ]
    return rows_by_table | {
        "messages": rng.sample([make_message(seq) for seq in range(500)], 500),
        "service_patches": make_patches(routes.SERVICES, 120),
        "booking_patches": make_patches(routes.BOOKINGS, 250),
        "report_requests": [make_request(index) for index in range(300)],
        "interleaved_messages": [make_message(150 * index) for index in range(400)],
    }
