"""A small dataset of the edge-case rows most likely to break a query.

All data is synthetic, including the deliberately malformed CSV and JSON.
"""

import csv
import io
import json
import random
from datetime import date, timedelta
from pathlib import Path

from clickyield.schemas import CATEGORY_FIELDS, HIT_FIELDS, SESSION_FIELDS
from tests.support import NEW_YEAR, TARGET_ACTION, make_envelope, write_tables

TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "all",
    "unknown",
    "(not set)",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "two\r\nlines",
    "back\\",
    "#hash",
    "Z",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f697",
]
IDS = [None, "", " ", "S1", "s1 ", *(f"s{number}" for number in range(90))]
DAYS = [None, date(1, 1, 1), date(1582, 10, 4), date(1970, 1, 1), date(9999, 12, 31)]
DAYS += [date(2024, 2, 26) + timedelta(days) for days in range(7)]
PATHS = [
    None,
    "",
    "h/cars",
    "h/CARS/a/b",
    "h/cars/",
    "h/cars/a",
    "h/cars/a/",
    "h/cars//b",
    "h/cars/a/b",
    "h/cars/a/b/c?x=1",
    "h/auto/a/b#top",
    "h/auto/cars/a/b",
    "h/cars/a?/auto/x/y",
    "h/?next=/cars/a/b",
    "h\n/cars/a\n/b",
    "h/" + "x" * 9000 + "/cars/a/far",
]
CHOICES = {
    "session_id": IDS,
    "client_id": [None, "007", "12345678901234567890.1234567890"],
    "visit_date": DAYS,
    "visit_time": [
        None,
        "14:30:00",
        "9:5:3",
        "24:00:00",
        "23:59:60",
        "14:30",
        " 1:2:3",
        "1:2:3\n",
    ],
    "visit_number": [None, -5, -1, 0, 1, 1, 2, 400, 2**53, 2**53 + 1],
    "utm_medium": [*TEXTS[:8], "organic", "organic", "Organic", "cpc", "cpc"],
    "utm_source": [*TEXTS, "friends", "friends", "friends"],
    "device_category": [
        None,
        "",
        "all",
        "mobile",
        "mobile",
        "Mobile",
        "desktop",
        "tablet",
    ],
    "geo_city": [*TEXTS, "Moscow", "Moscow", "Moscow", "Moscow "],
    "hit_date": DAYS,
    "hit_time": [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        -0.0,
        0.0,
        1.5,
        1e300,
        -3.0,
    ],
    "hit_number": [None, -1, 0, 1, 2, 2, 3, 9],
    "hit_page_path": PATHS,
    "event_action": [
        None,
        "",
        "view",
        "view",
        "view",
        "click",
        "scroll",
        TARGET_ACTION.upper(),
        TARGET_ACTION,
    ],
    "event_value": [None, float("nan"), 0.1, 1e21],
}
TERMS = {
    "target_action": [TARGET_ACTION, TARGET_ACTION],
    "organic_medium": ["organic", ""],
    "social_source": ["friends"],
    "presence_city": ["Moscow", "caf\u00e9"],
    "device_category": ["mobile", "desktop"],
    "utm_medium": ["CPC", "organic", "a"],
    "geo_city": ["CAF\u00c9", "Moscow"],
}
INVALID_CELLS = [
    "2023-02-29",
    "2024-2-3",
    " 1",
    "+7",
    "1.",
    ".5",
    "1e3",
    "1d",
    "0x1",
    "9" * 19,
    "None",
]
INVALID_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{} {}",
    '{"hits": [],}',
    '{"hits": [{"hit_time": NaN}]}',
    '{"sessions": {}}',
    '{"sessions": "[]"}',
    '{"hits": [null]}',
    '{"hits": [{"Session_id": "x", "hit_number": "1"}]}',
    '{"hits": [{"hit_number": 1.0}]}',
    '{"hits": [{"hit_date": "2023-02-29"}], "sessions": [{}]}',
    '{"sessions": [{"session_id": null}]}',
]
REQUEST_NUMBERS = [1, 2, -2.7, 2**31, True, None, "3", " +4 ", "9.5", "", [1], {}]


def _record(rng: random.Random, fields: tuple[str, ...], session_ids: list) -> dict:
    record = {name: rng.choice(CHOICES.get(name, TEXTS)) for name in fields}
    return record | {"session_id": rng.choice(session_ids)}


def _make_export_file(rng: random.Random, file_index: int) -> dict:
    kind, fields = [("sessions", SESSION_FIELDS), ("hits", HIT_FIELDS)][file_index % 2]
    header = ["session_id", "extra", *rng.sample(fields[1:], len(fields) - 3)]
    rng.shuffle(header)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"]))
    writer.writerow(header)
    for _ in range(file_index * 3):
        record = _record(rng, fields, IDS)
        cells = [record.get(name, 1) for name in header] + ["surplus"]
        cells[rng.randrange(len(cells))] = rng.choice(INVALID_CELLS)
        writer.writerow(cells[: rng.choice([3, len(header), len(header), len(cells)])])
    body = rng.choice(["", "\ufeff"]) + buffer.getvalue()
    return {
        "file_name": f"{rng.choice('aZ_')}{file_index}.csv",
        "kind": kind,
        "body": body,
    }


def _make_json_record(
    rng: random.Random, fields: tuple[str, ...], session_ids: list
) -> dict:
    record = json.loads(
        json.dumps(_record(rng, fields, session_ids), default=str),
        parse_constant=lambda _: None,
    )
    record.pop(rng.choice(fields[1:]))
    return record | {"created_at": rng.choice([None, "2024-03-31 02:30:00"])}


def _make_inbox_files(rng: random.Random) -> list[dict]:
    session_ids = ["", "s1", "s2", "late", *(f"new{i}" for i in range(40))]
    bodies = [*INVALID_BODIES, "{}", '{"sessions": null, "note": 1}'] + [
        make_envelope(
            [
                _make_json_record(rng, SESSION_FIELDS, session_ids)
                for _ in range(rng.randrange(4))
            ],
            [
                _make_json_record(rng, HIT_FIELDS, session_ids + IDS)
                for _ in range(rng.randrange(12))
            ],
        )
        for _ in range(50)
    ]
    prefixes = ["a", "Z", "_", ".", "a b:[", "\u00e9%41"]
    extensions = [".json"] * 9 + [".JSON", ".txt"]
    return [
        {
            "file_name": f"{rng.choice(prefixes)}{i}{rng.choice(extensions)}",
            "arrived_at": NEW_YEAR + timedelta(microseconds=rng.randrange(8)),
            "body": body,
        }
        for i, body in enumerate(bodies + bodies[-3:])
    ]


def _make_requests(rng: random.Random) -> list[dict]:
    def make_body() -> str:
        payload = {
            name: rng.choice(CHOICES.get(name, TEXTS)) for name in CATEGORY_FIELDS
        }
        edge_case_value = rng.choice([7, True, {"b": [1], "a": "x"}, "new", "CP"])
        payload[rng.choice(CATEGORY_FIELDS)] = edge_case_value
        numeric_field = rng.choice(
            ["visit_number", "visit_hour", "visit_dayofweek", "Visit_Hour"]
        )
        return json.dumps(payload | {numeric_field: rng.choice(REQUEST_NUMBERS)})

    return [
        {
            "request_id": i * 3,
            "received_at": NEW_YEAR + timedelta(minutes=rng.randrange(-200, 200)),
            "body": body,
        }
        for i, body in enumerate([*INVALID_BODIES, *(make_body() for _ in range(100))])
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    line_numbers = rng.sample(range(-50, 1_000), 200)
    hit_session_ids = [*IDS[:70], "late", "orphan", *["s1"] * 35]
    hits = [_record(rng, HIT_FIELDS, hit_session_ids) for _ in range(500)]
    terms = [(name, term) for name, values in TERMS.items() for term in values]
    return write_tables(
        output_dir,
        web_sessions=[
            {"line_no": n, **_record(rng, SESSION_FIELDS, IDS)} for n in line_numbers
        ],
        web_hits=[
            *hits,
            *hits[:50],
            {"session_id": "late", "event_action": TARGET_ACTION},
        ],
        export_files=[
            *(_make_export_file(rng, i) for i in range(10)),
            {"file_name": "empty.csv", "kind": "hits", "body": ""},
            {"file_name": "notes.csv", "kind": "notes", "body": "a,b\n1,2.5\n"},
        ],
        inbox_files=_make_inbox_files(rng),
        score_requests=_make_requests(rng),
        business_terms=[
            {"term_id": term_id, "list_name": name, "term": term}
            for term_id, (name, term) in reversed(list(enumerate(terms)))
        ],
    )
