"""Fuzz tests that compare parsing of randomly mutated JSON against Python's json module."""

import json
import random
import re
from datetime import datetime
from decimal import Decimal

from clickyield.schemas import CREATED_AT_FIELD, RECORD_SCHEMAS
from clickyield.sources.requests import NUMBER_DEFAULTS, read_requests
from tests.support import make_df, inbox, rows

ENVELOPE = (
    '{"sessions":[{"session_id":"a","client_id":10.50,"visit_number":12}],"x":[1,"\\"client_id"],'
    '"hits":[{},{"hit_date":"2024-02-29","hit_time":-1.5e2,"created_at":"2024-12-31 23:59:50"}]}'
)
REQUEST = (
    '{"visit_number":"12","visit_hour":-21.5,"x":[null],"visit_dayofweek":214748364}'
)
JSON_FRAGMENTS = [
    *'{}[]",:\\ \n\t\f/01239.eE+-x\x00',
    "null",
    "true",
    '""',
    "[]",
    "{}",
    "\\u0061",
]
VALUE_PATTERNS = [r'"[^"]*"|-?[0-9][0-9.e]*', r"\[.*?\]|\{\}"]
TIME_FORMATS = {"date": "%Y-%m-%d", "timestamp": "%Y-%m-%d %H:%M:%S"}


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def generate_mutations(text: str, count: int) -> list[str]:
    rng, mutations = random.Random(11), set()
    while len(mutations) < count:
        mutated = text
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(mutated) + 1)
            spans = [(start, start), (start, start + 1)]
            value_spans = [
                match.span()
                for pattern in VALUE_PATTERNS
                for match in re.finditer(pattern, mutated)
            ]
            start, end = rng.choice([*spans, rng.choice(value_spans)])
            mutated = (
                mutated[:start] + rng.choice(["", *JSON_FRAGMENTS]) + mutated[end:]
            )
        mutations.add(mutated)
    return sorted(mutations)


def parse(text: str):
    return json.loads(text, parse_int=RawJsonNumber, parse_float=RawJsonNumber)


def fits(field_name: str, data_type: str, value) -> bool:
    if data_type == "double" or (
        field_name == "client_id" and type(value) is RawJsonNumber
    ):
        return type(value) is RawJsonNumber
    if data_type == "bigint":
        return type(value) is RawJsonNumber and value.removeprefix("-").isdigit()
    if type(value) is not str or data_type == "string":
        return type(value) is str
    try:
        parsed = datetime.strptime(value, TIME_FORMATS[data_type])
    except ValueError:
        return False
    return value == str(parsed.date() if data_type == "date" else parsed)


def expected_reason(body: str) -> str | None:
    try:
        document = parse(body)
    except ValueError:
        return "not_json"
    if not isinstance(document, dict):
        return "bad_shape"
    arrays = {
        name: [] if document.get(name) is None else document[name]
        for name in RECORD_SCHEMAS
    }
    if not all(
        type(a) is list and all(type(r) is dict for r in a) for a in arrays.values()
    ):
        return "bad_shape"
    fields = [
        (
            name,
            {
                f.name: f.dataType.simpleString() for f in (*schema, CREATED_AT_FIELD)
            }.get(name),
            value,
        )
        for table, schema in RECORD_SCHEMAS.items()
        for record in arrays[table]
        for name, value in record.items()
    ]
    if any(data_type is None for _, data_type, _ in fields):
        return "unknown_field"
    if not all(
        value is None or fits(name, data_type, value)
        for name, data_type, value in fields
    ):
        return "bad_value"
    if any(session.get("session_id") is None for session in arrays["sessions"]):
        return "missing_session_id"
    return None


def expected_request(body: str) -> tuple:
    try:
        fields = NUMBER_DEFAULTS | parse(body)
    except (ValueError, TypeError):
        return "bad_body", None, None, None
    numbers = []
    for name in NUMBER_DEFAULTS:
        value = fields[name]
        is_integer_string = type(value) is str and re.fullmatch(
            " *[+-]?[0-9]+ *", value
        )
        is_numeric = is_integer_string or isinstance(value, RawJsonNumber | int)
        if not (is_numeric and -(2**31) - 1 < Decimal(value) < 2**31):
            return name, None, None, None
        numbers.append(int(Decimal(value)))
    return None, *numbers


def test_fuzzed_requests_match_reference_parser(spark):
    bodies = generate_mutations(REQUEST, 20_000)
    requests_df = make_df(spark, "position int, body string", list(enumerate(bodies)))
    actual = rows(read_requests(requests_df), "position", "error", *NUMBER_DEFAULTS)
    expected = {body: expected_request(body) for body in bodies}
    assert {bodies[row[0]]: row[1:] for row in actual} == expected
