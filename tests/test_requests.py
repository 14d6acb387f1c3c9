"""Tests for scoring request parsing. The malformed bodies are synthetic."""

from clickyield.sources.requests import read_request_categories, read_requests
from tests.support import make_df, rows


def requests(spark, bodies):
    return make_df(spark, "request_id bigint, body string", list(enumerate(bodies)))


def parse_request_bodies(spark, bodies):
    return read_requests(requests(spark, bodies)).orderBy("request_id").collect()


def test_missing_fields_use_defaults(spark):
    [request] = parse_request_bodies(
        spark, ['{"Visit_Number": "x", "context": {"visit_hour": 3}}']
    )
    assert tuple(request) == (0, None, 1, 12, 0, None, None, None, None, None)


def test_numeric_fields_are_coerced_or_rejected(spark):
    valid = {
        "2.7": 2,
        "-2.7": -2,
        "1e2": 100,
        "true": 1,
        "false": 0,
        '"3"': 3,
        '"  +031 "': 31,
        "2147483647.9999999999": 2**31 - 1,
        '"-2147483648"': -(2**31),
    }
    invalid = [
        "null",
        '"9.5"',
        '""',
        '"x"',
        '"\\t1"',
        '"true"',
        "[1]",
        "{}",
        "2147483648",
        "1e30",
    ]
    values = [*valid, *invalid]
    parsed = parse_request_bodies(
        spark, [f'{{"visit_hour": {value}}}' for value in values]
    )
    assert {
        value: (row.visit_hour, row.error) for value, row in zip(values, parsed)
    } == {
        value: (valid.get(value), None if value in valid else "visit_hour")
        for value in values
    }


def test_invalid_request_reports_first_error_and_nulls_fields(spark):
    bodies = [
        None,
        "",
        "[]",
        "null",
        '{"a": 1} x',
        '{"visit_dayofweek": null, "visit_hour": "x"}',
    ]
    parsed = parse_request_bodies(spark, bodies)
    assert [row.error for row in parsed] == ["bad_body"] * 5 + ["visit_hour"]
    assert {value for row in parsed for value in row[2:]} == {None}


def test_categorical_fields_are_coerced_to_strings(spark):
    cases = {
        '" Mo\\u0073cow "': " Moscow ",
        '""': "",
        '"null"': "null",
        "null": None,
        "77": "77",
        **{
            number: number
            for number in ("1.0", "12345678.9", "1e400", "-0", "0." + "1" * 1_100)
        },
        '[1.50, {"q": "\\"\\u00e9\\\\]"}]': '[1.50,{"q":"\\"é\\\\]"}]',
        "[ " * 3_000 + "]" * 3_000: "[" * 3_000 + "]" * 3_000,
        '"a: [1.5"': "a: [1.5",
        "true": "true",
        '{"b": [1, null], "a": "x y"}': '{"b":[1,null],"a":"x y"}',
    }
    parsed = parse_request_bodies(
        spark, [f'{{"geo_city": {value}}}' for value in cases]
    )
    assert [row.geo_city for row in parsed] == list(cases.values())


def test_categories_are_parsed_despite_invalid_numeric_field(spark):
    categories_df = read_request_categories(
        requests(spark, ['{"visit_hour": [], "geo_city": "A"}', "[]"])
    )
    assert rows(categories_df, "request_id", "geo_city") == [(0, "A")]


def test_parses_deep_nesting_and_long_tokens(spark):
    extra_fields = [
        '"x": ' + "[" * 5_000 + "]" * 5_000,
        f'"{"n" * 60_000}": 1',
        '"x": ' + "9" * 1_100,
    ]
    parsed = parse_request_bodies(
        spark, [f'{{{field}, "visit_hour": 3}}' for field in extra_fields]
    )
    assert [(row.error, row.visit_hour) for row in parsed] == [(None, 3)] * 3
