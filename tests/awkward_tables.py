"""Generate source tables from small pools of edge-case values, so that ties and boundary cases are frequent.

All names, addresses, passwords, chat messages and malformed request bodies here are synthetic test data.
"""

import json
import random
from datetime import timedelta

from kinlake import schemas
from tests.support import event_store_uuid, utc

TEXTS = [
    "hello",
    "Hello",
    " padded ",
    "NA",
    "null",
    "007",
    "#hash",
    'say "hi", then \\ go\\',
    '"',
    '""',
    '",',
    "line\nbreak",
    "line\r\nbreak",
    "lone\rreturn",
    "\r",
    "\n",
    " ",
    "\t\u00a0\u3000\x1c\x85",
    "\u200b",
    "\ufeffmark",
    "nul\x00byte",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f600",
    "\uffee",
    "long, " * 5000,
]
TIMESTAMP_STRINGS = [
    "2023-12-31",
    "2024-01-01T00:00:00",
    "2024-01-29 23:59:59.999999",
    "2024-01-30",
    "2024-01-30T10:00:00.5Z",
    "2024-01-30 20:30:00-03:30",
    "2024-01-30 20:30:00.000001-03:30",
    "2024-01-31 00:00:00",
    "2024-01-31T01:00:00+02:00",
    "2024-02-02 08:00:00",
]
INVALID_TIMESTAMPS = [
    "12:30",
    "2024",
    "17/12/2023",
    "2023-02-30",
    "2024-01-30 25:10:00",
    "2024-01-30 10:00",
    "2024-01-30\n",
    "2024-01-30 10:00:00.1234567",
    "2024-01-3",
    "0000-00-00 00:00:00",
]
EMAILS = [
    "ann@example.com",
    "Ann@example.com",
    " ann@example.com",
    *(f"u{n}@example.org" for n in range(25)),
]
IDS = [*range(1, 13), -7, 2**53 + 1]
UUIDS = [event_store_uuid("thing", i) for i in range(4)]
FILE_NAMES = [
    "photo.img",
    "Photo.img",
    ".hidden",
    "_part",
    "a b%20[1].txt",
    "caf\u00e9",
    "cafe\u0301",
    "a/b",
    "",
]

MIDNIGHTS = [
    utc(day)
    for day in (
        "2023-12-31",
        "2024-01-01",
        "2024-01-23",
        "2024-01-24",
        "2024-01-30",
        "2024-01-31",
    )
]
CLOCK_MINUTES = [0, 0, 5, 10, 15, 60, 360, 1380]
MICROSECOND = timedelta(microseconds=1)

MALFORMED_BODIES = [
    "",
    "null",
    "7",
    '"text"',
    "[]",
    "{",
    "a=1&b=2",
    "{}",
    "{'name': 'single'}",
    '{"name": NaN}',
    None,
]
BODY_CORRUPTION_TEMPLATES = [
    "[{}]",
    "{} trailing",
    "{}]",
    "{0}{0}",
    "{0},{0}",
    "{},",
    "\ufeff{}",
]
INVALID_VALUES = [
    None,
    7,
    1.5,
    1.0,
    1e30,
    True,
    "1",
    "true",
    "",
    [],
    {"id": 1},
    2**63,
    "x@y.zz\n",
    *INVALID_TIMESTAMPS,
]


class FuzzGenerator:
    """Seeded random value generator. About one value in twelve is missing or malformed."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, values, odd=(None,)):
        return self.random.choice(
            odd if odd and self.random.random() < 0.08 else values
        )

    def word(self, *values, odd=()):
        return self.pick(values, (None, "", *odd))

    def text(self):
        return self.word(*TEXTS)

    def time_text(self):
        return self.word(*TIMESTAMP_STRINGS, *TIMESTAMP_STRINGS, *INVALID_TIMESTAMPS)

    def number(self):
        return self.pick(IDS, (None, 999, 2**63 - 1))

    def uuid(self, entity_type, count):
        known_ids = [event_store_uuid(entity_type, i) for i in range(1, count + 1)]
        return self.word(*known_ids, odd=(known_ids[0].upper(), "stranger"))

    def instant(self):
        time_of_day = timedelta(minutes=self.random.choice(CLOCK_MINUTES))
        return (
            self.random.choice(MIDNIGHTS)
            + time_of_day
            + self.random.choice((-1, 0, 0, 0, 1)) * MICROSECOND
        )

    def time(self):
        return self.pick([self.instant()])

    def amount(self):
        amounts = [0.1, 0.2, 19.99, -5.0, 0.0, 0.005, -0.015, 1.005, 12345678.9]
        return self.pick(
            amounts, (None, float("nan"), float("inf"), float("-inf"), 1e-9)
        )

    def repeated(self, count, row_factory):
        rows = [row_factory() for _ in range(count)]
        return rows + self.random.choices(rows, k=count // 5)

    def body(self, fields):
        """Generate a JSON body whose fields are occasionally missing, duplicated, miscased or of the wrong type."""
        pairs = [
            (name, self.pick(values, INVALID_VALUES)) for name, values in fields.items()
        ]
        name, value = self.random.choice(pairs)
        pairs = self.pick(
            [pairs],
            [pairs[1:], [*pairs, (name, 7)], [(name.upper(), value), *pairs[1:]]],
        )
        pairs = self.random.choice(
            [pairs, [(name, None), *pairs], [*pairs, ("extra", {"deep": [1]})]]
        )
        payload = (
            " {"
            + ",\n".join(
                f"{json.dumps(name)}: {json.dumps(value)}" for name, value in pairs
            )
            + "} "
        )
        return self.pick(
            [
                self.pick(
                    [payload],
                    [
                        template.format(payload)
                        for template in BODY_CORRUPTION_TEMPLATES
                    ],
                )
            ],
            MALFORMED_BODIES,
        )


def generate_edge_case_tables(seed):
    fuzz = FuzzGenerator(seed)
    return {
        **_generate_relational_tables(fuzz),
        **_generate_event_tables(fuzz),
        **_generate_api_tables(fuzz),
    }


def _generate_relational_tables(fuzz):
    ids = [*IDS, *range(20, 60)]
    statuses = (
        "read",
        "read",
        "unread",
        "unread",
        "READ",
        "Unread",
        "read ",
        "archived",
    )
    return {
        schemas.USERS: [
            (
                n,
                fuzz.text(),
                fuzz.text(),
                fuzz.word(*EMAILS),
                fuzz.time_text(),
                fuzz.time(),
            )
            for n in ids
        ],
        schemas.GROUPS: [
            (n, fuzz.text(), fuzz.text(), fuzz.time_text(), fuzz.time()) for n in ids
        ],
        schemas.MEMBERSHIPS: [
            (None, None),
            *fuzz.repeated(110, lambda: (fuzz.number(), fuzz.number())),
        ],
        schemas.ACTIVITIES: [
            (
                *(
                    n,
                    fuzz.number(),
                    fuzz.number(),
                    fuzz.word("event", "meeting", "training", "Event"),
                ),
                *(fuzz.text(), fuzz.text(), fuzz.text(), fuzz.time_text()),
                *(fuzz.word("planned", "ongoing", "done", "done "), fuzz.time()),
            )
            for n in range(120)
        ],
        schemas.READ_MARKS: [
            (
                n,
                fuzz.pick([1, 2, 3, 4]),
                fuzz.pick(range(1, 9)),
                fuzz.word(*statuses),
                fuzz.time(),
            )
            for n in range(250)
        ],
        schemas.RELATIONSHIPS: fuzz.repeated(
            170,
            lambda: (
                fuzz.random.choice([1, 1, 1, *ids[:26]]),
                fuzz.random.choice([999, *ids[:26]]),
                fuzz.pick(
                    ["FRIEND", "FRIEND", "FOLLOW", "FOLLOW", "BLOCKED"], ["friend", ""]
                ),
                fuzz.time(),
            ),
        ),
    }


def _generate_event_tables(fuzz):
    def make_user_id():
        return fuzz.uuid("user", 4)

    def make_session_event():
        return (
            make_user_id(),
            fuzz.time(),
            fuzz.uuid("session", 120),
            fuzz.word("START", "END", odd=("PING", "start", "END ")),
        )

    def make_message():
        return (
            fuzz.uuid("group", 14),
            fuzz.time(),
            fuzz.uuid("message", 40),
            make_user_id(),
            fuzz.text(),
        )

    def make_notification():
        state = fuzz.word(
            "SENT", "SEEN", "DELETED", "CLICKED", odd=("clicked", "CLICKED ")
        )
        return (
            make_user_id(),
            fuzz.time(),
            fuzz.uuid("notification", 14),
            fuzz.text(),
            state,
            fuzz.time(),
        )

    def make_purchase():
        currency = fuzz.word("EUR", "USD", "GBP", odd=("eur", "\u20ac", "UNKNOWN"))
        return (
            make_user_id(),
            fuzz.time(),
            fuzz.uuid("purchase", 90),
            fuzz.word("coins", "*", "NA"),
            fuzz.amount(),
            currency,
        )

    row_factories = zip(
        schemas.EVENT_TABLES,
        (make_session_event, make_message, make_notification, make_purchase),
        strict=True,
    )
    return {
        table: [(None,) * len(table.columns), *fuzz.repeated(350, factory)]
        for table, factory in row_factories
    }


def _generate_api_tables(fuzz):
    uuids = [*UUIDS, UUIDS[0].upper()]
    members = [
        [],
        [{"id": 2}, {"id": 1}, {"id": 2}],
        [{"id": 999}, {"id": "3"}, {"id": 4.0}, 5, None, {"id": -7}],
    ]
    post_fields_by_path = {
        "/users": {
            "firstName": TEXTS,
            "lastName": [None, "Lee"],
            "email": [
                *EMAILS[:5],
                "a..b@example.com",
                "a@example.c",
                *(f"o'new.{n}@a.example.org" for n in range(9)),
            ],
            "password": ["", "made-up-secret"],
        },
        "/groups": {
            "name": TEXTS,
            "description": TEXTS,
            "users": [*members, json.dumps(members[1])],
        },
        "/messages": {
            "conversation_id": uuids,
            "message_id": uuids,
            "sender_id": [1, -(2**63), 2**63 - 1],
            "content": TEXTS,
            "created_at": TIMESTAMP_STRINGS,
        },
        "/notifications": {
            "notification_id": uuids,
            "user_id": [1, 2, 3],
            "type": ["info", ""],
            "message": TEXTS,
            "read": [True, False],
            "created_at": TIMESTAMP_STRINGS,
        },
    }
    path_ids = [
        "1",
        "1",
        "002",
        "999",
        "3.0",
        "3\n",
        "-7",
        "\u0663",
        "undefined",
        "",
        "9" * 19,
        str(2**53 + 1),
    ]
    requests = [
        ("POST", path, fuzz.body(fields))
        for path, fields in post_fields_by_path.items()
        for _ in range(120)
    ]
    requests += [
        ("POST", "/users/", "{}"),
        ("post", "/users", "{}"),
        ("GET", "/users", None),
    ]
    requests += [
        ("GET", f"/{route}/{key}", None)
        for route in ("users", "groups", "notifications")
        for key in path_ids
    ]
    requests += [("DELETE", f"/users/{key}", None) for key in path_ids]
    requests += [
        ("GET", f"/messages/{key}", None)
        for key in (UUIDS[0].upper(), UUIDS[1], UUIDS[1], UUIDS[2] + "/")
    ]
    requests += [
        ("GET", f"/storage/download/{name}", None)
        for name in [*FILE_NAMES, "missing"] * 6
    ]
    request_ids = fuzz.random.sample(range(10_000), len(requests))
    file_contents = [b"", b"\x00\xff", b"same", bytes(range(256)) * 50]
    return {
        schemas.API_REQUESTS: [
            (n, fuzz.instant(), *request)
            for n, request in zip(request_ids, requests, strict=True)
        ],
        schemas.FILE_UPLOADS: [
            (
                n,
                fuzz.instant(),
                fuzz.random.choice(FILE_NAMES),
                fuzz.random.choice(file_contents),
            )
            for n in range(150)
        ],
    }
