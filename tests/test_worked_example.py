"""Test reports against hand-calculated results for eight synthetic visits."""

import csv
import math
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from clickyield.jobs.analysis import analyze
from clickyield.store.commits import get_current_version
from clickyield.terms import SOCIAL_SOURCES
from tests.support import NEW_YEAR, TARGET_ACTION, add_line_numbers, write_tables

SOCIAL_SOURCE = SOCIAL_SOURCES[0]
MONDAY = date(2024, 1, 1)
SUNDAY = date(2024, 2, 4)

SESSION_COLUMNS = (
    "session_id visit_date visit_time utm_source utm_medium utm_campaign".split()
)
SESSION_COLUMNS += ["device_category", "geo_city"]
SESSIONS = [
    ("a", MONDAY, "9:05:03", "x", "organic", "c1", "mobile", "Moscow"),
    ("b", MONDAY, "09:59:59", "x", "organic", "c2", "mobile", "Moscow"),
    ("c", MONDAY, "12:00:00", "x", "cpc", "c1", "desktop", "Kazan"),
    ("d", MONDAY, "25:00:00", "y", "cpc", None, "desktop", None),
    ("e", SUNDAY, None, "y", "", "c2", "mobile", "moscow"),
    ("f", SUNDAY, "23:00:00", SOCIAL_SOURCE, None, "c3", "tablet", "Kazan"),
    ("g", None, "10:00:00", SOCIAL_SOURCE, "cpc", "c1", None, "Moscow"),
    ("h", SUNDAY, "23:30:00", None, "banner", None, "mobile", "Omsk"),
    ("a", SUNDAY, "01:00:00", "late", "late", "late", "late", "late"),
    (None, MONDAY, "01:00:00", "x", "organic", "c1", "mobile", "Moscow"),
]
# Visits a, b and e convert. Visits a, c and e view a car page. Visits f, g and h have no hits.
HIT_COLUMNS = ["session_id", "hit_number", "hit_page_path", "event_action"]
HITS = [
    ("a", 1, "s/cars/kia/rio/1", "view"),
    ("a", 1, "s/cars/kia/rio/1", "view"),
    ("a", 3, "s/auto/bmw/x5?from=/cars/no/no", TARGET_ACTION),
    ("a", 3, "s/", "view"),
    ("a", 7, None, TARGET_ACTION),
    ("b", None, "s/cars", TARGET_ACTION),
    ("b", 2, "s/CARS/kia/rio", "view"),
    ("c", 1, "s/cars/kia/rio#top", "view"),
    ("d", 1, "", f"{TARGET_ACTION} "),
    ("e", 4, "s/?next=/cars/kia/rio", TARGET_ACTION),
    ("A", 1, "s/cars/kia/rio", TARGET_ACTION),
    ("A", 1, "s/cars/kia/rio", TARGET_ACTION),
    (None, 1, "s/", TARGET_ACTION),
]
ORPHAN_HIT = (
    "A",
    None,
    None,
    1,
    None,
    None,
    "s/cars/kia/rio",
    None,
    TARGET_ACTION,
    None,
    None,
)
REQUESTS = [
    '{"geo_city": "Moscow", "utm_medium": "", "visit_hour": []}',
    '{"geo_city": "late", "utm_medium": null, "utm_source": 7}',
    '{"geo_city": "late", "utm_medium": null, "utm_source": "7"}',
    "[]",
    None,
]
ALL_NULL_COLUMNS = (
    "client_id visit_number utm_adcontent utm_keyword device_os device_brand".split()
)
ALL_NULL_COLUMNS += (
    "device_model device_screen_resolution device_browser geo_country".split()
)


def expected_significance(chi2: float | None) -> tuple:
    return (
        (None,) * 3 if chi2 is None else (chi2, math.erfc(math.sqrt(chi2 / 2)), False)
    )


def expected_conversion(visits: int, conversions: int) -> tuple:
    return visits, conversions, 100 * conversions / visits


def cube(device: str, **cells: tuple[int, int]) -> list[tuple]:
    return [
        (device != "all", device, *key.split("_"), *expected_conversion(*cells[key]))
        for key in cells
    ]


EXPECTED_QUERY_RESULTS = {
    "session_null_profile": [
        *((name, 8, 100.0) for name in ALL_NULL_COLUMNS),
        *(
            (name, 1, 12.5)
            for name in ("visit_date", "visit_time", "utm_source", "utm_medium")
        ),
        *((name, 1, 12.5) for name in ("device_category", "geo_city")),
        ("utm_campaign", 2, 25.0),
    ],
    "orphan_hits": [ORPHAN_HIT, ORPHAN_HIT],
    "hits_before_conversion": [
        ("a", 3, 2, 2),
        ("b", None, 1, 0),
        ("c", None, 1, 1),
        ("d", None, 1, 0),
        ("e", 4, 0, 0),
        *((session_id, None, 0, 0) for session_id in "fgh"),
    ],
    "product_viewers": [
        ("a", None, MONDAY, "x", "c1"),
        ("c", None, MONDAY, "x", "c1"),
        ("e", None, SUNDAY, "y", "c2"),
    ],
    "traffic_value_counts": [
        (dimension, value, visits, rank)
        for dimension, counts in {
            "device_category": {"mobile": 4, "desktop": 2, "tablet": 1},
            "utm_medium": {"cpc": 3, "organic": 2, "": 1, "banner": 1},
            "utm_source": {"x": 3, SOCIAL_SOURCE: 2, "y": 2},
            "geo_city": {"Moscow": 3, "Kazan": 2, "Omsk": 1, "moscow": 1},
        }.items()
        for rank, (value, visits) in enumerate(counts.items(), start=1)
    ],
    "top_medium_shares": [
        ("cpc", 1, 3, 300 / 7),
        ("organic", 2, 2, 200 / 7),
        ("", 3, 1, 100 / 7),
        ("banner", 4, 1, 100 / 7),
    ],
    "page_type_reach": [("car_card", 7, 4, 3), ("other", 5, 3, 1)],
    "conversion_by_segment": [
        ("traffic_type", "organic", *expected_conversion(2, 2)),
        ("traffic_type", "paid", *expected_conversion(6, 1)),
        ("region", "presence", *expected_conversion(3, 2)),
        ("region", "other", *expected_conversion(5, 1)),
        ("source_type", "social", *expected_conversion(2, 0)),
        ("source_type", "other", *expected_conversion(6, 3)),
    ],
    "segment_conversion_totals": [
        *cube("all", all_all=(8, 3), organic_all=(2, 2), paid_all=(6, 1)),
        *cube("all", all_presence=(3, 2), all_other=(5, 1)),
        *cube("all", organic_presence=(2, 2), paid_presence=(1, 0), paid_other=(5, 1)),
        *cube("mobile", all_all=(4, 3), organic_all=(2, 2), paid_all=(2, 1)),
        *cube("mobile", all_presence=(2, 2), all_other=(2, 1)),
        *cube("mobile", organic_presence=(2, 2), paid_other=(2, 1)),
        *cube(
            "desktop",
            all_all=(2, 0),
            paid_all=(2, 0),
            all_other=(2, 0),
            paid_other=(2, 0),
        ),
        *cube(
            "tablet",
            all_all=(1, 0),
            paid_all=(1, 0),
            all_other=(1, 0),
            paid_other=(1, 0),
        ),
    ],
    "conversion_by_weekday_hour": [
        (0, 9, *expected_conversion(2, 2), 0),
        (0, 12, *expected_conversion(2, 0), 1),
        (6, 12, *expected_conversion(1, 1), 1),
        (6, 23, *expected_conversion(2, 0), 0),
    ],
    "conversion_funnel_by_medium": [
        ("organic", 2, 2, 1, 1, 1),
        ("cpc", 3, 2, 1, 0, 0),
        ("", 1, 1, 1, 1, 0),
        ("banner", 1, 0, 0, 0, 0),
    ],
    "top_campaigns_product_viewers": [
        ("c1", 1, *expected_conversion(2, 1)),
        ("c2", 2, *expected_conversion(1, 1)),
    ],
    "car_model_demand": [
        ("kia", "rio", 3, *expected_conversion(2, 1)),
        ("bmw", "x5", 1, *expected_conversion(1, 1)),
    ],
    "device_pair_tests": [
        ("desktop", "mobile", 2, 0, 4, 3, *expected_significance(0.75)),
        ("desktop", "tablet", 2, 0, 1, 0, *expected_significance(None)),
        ("mobile", "tablet", 4, 3, 1, 0, *expected_significance(5 / 96)),
    ],
    "source_significance_screen": [
        ("x", 3, 2, 5, 1, *expected_significance(0.32), True),
        ("y", 2, 1, 6, 2, *expected_significance(0.0), True),
        (SOCIAL_SOURCE, 2, 0, 6, 3, *expected_significance(8 / 45), False),
    ],
    "monthly_hypothesis_tests": [
        ("2024-01", "organic", 2, 2, 2, 0, *expected_significance(1.0)),
        ("2024-01", "mobile", 2, 2, 2, 0, *expected_significance(1.0)),
        ("2024-01", "presence_city", 2, 2, 2, 0, *expected_significance(1.0)),
        ("2024-02", "organic", 0, 0, 3, 1, *expected_significance(None)),
        ("2024-02", "mobile", 2, 1, 1, 0, *expected_significance(0.0)),
        ("2024-02", "presence_city", 0, 0, 3, 1, *expected_significance(None)),
    ],
    "balanced_class_weights": [
        *((session_id, 1, 3, 4 / 3) for session_id in "abe"),
        *((session_id, 0, 5, 0.8) for session_id in "cdfgh"),
    ],
    "request_category_coverage": [
        ("device_category", 3, 3, 0, 0),
        ("utm_medium", 3, 2, 0, 0),
        ("utm_source", 3, 1, 2, 1),
        ("geo_country", 3, 3, 0, 0),
        ("geo_city", 3, 0, 2, 1),
    ],
}

EXPECTED_CORRELATIONS = {
    **{
        ("visit_number", other): (0, None)
        for other in ("visit_number", "device", "organic")
    },
    **{("visit_number", other): (0, None) for other in ("presence_city", "target")},
    **{(name, name): (8, 1.0) for name in ("organic", "presence_city", "target")},
    ("device", "device"): (7, 1.0),
    ("device", "organic"): (7, 2 / math.sqrt(200)),
    ("device", "presence_city"): (7, 2 / math.sqrt(200)),
    ("device", "target"): (7, 3 / math.sqrt(240)),
    ("organic", "presence_city"): (8, 10 / math.sqrt(180)),
    ("organic", "target"): (8, 10 / math.sqrt(180)),
    ("presence_city", "target"): (8, 7 / 15),
}
EXPECTED_REPORTS = {
    "summary": [(*expected_conversion(8, 3), False, False, False)],
    "duplicate_sessions": [(10, 1, 1, 1)],
    "null_profile": EXPECTED_QUERY_RESULTS["session_null_profile"],
    "visits_by_month": [("2024-01", 4), ("2024-02", 3)],
    "visits_by_category": EXPECTED_QUERY_RESULTS["traffic_value_counts"],
    "medium_shares": EXPECTED_QUERY_RESULTS["top_medium_shares"],
    "correlations": {
        (*ordered_pair, *stats)
        for pair, stats in EXPECTED_CORRELATIONS.items()
        for ordered_pair in (pair, pair[::-1])
    },
    "hypothesis_tests": [
        (
            "organic",
            2,
            2,
            6,
            1,
            1,
            1 / 6,
            *expected_significance(1.6)[:2],
            math.sqrt(1 / 5),
            False,
        ),
        (
            "mobile",
            4,
            3,
            4,
            0,
            3 / 4,
            0,
            *expected_significance(32 / 15)[:2],
            math.sqrt(4 / 15),
            False,
        ),
        (
            "presence_city",
            3,
            2,
            5,
            1,
            2 / 3,
            1 / 5,
            *expected_significance(0.32)[:2],
            0.2,
            False,
        ),
    ],
    "conversion_by_source": [
        ("x", 1, *expected_conversion(3, 2)),
        (SOCIAL_SOURCE, 2, *expected_conversion(2, 0)),
        ("y", 3, *expected_conversion(2, 1)),
    ],
    "conversion_by_device": [
        ("mobile", 1, *expected_conversion(4, 3)),
        ("desktop", 2, *expected_conversion(2, 0)),
        ("tablet", 3, *expected_conversion(1, 0)),
    ],
    "conversion_by_city": [
        ("Moscow", 1, *expected_conversion(3, 2)),
        ("Kazan", 2, *expected_conversion(2, 0)),
        ("Omsk", 3, *expected_conversion(1, 0)),
        ("moscow", 4, *expected_conversion(1, 1)),
    ],
    "conversion_by_campaign": [
        ("c1", 1, *expected_conversion(3, 1)),
        ("c2", 2, *expected_conversion(2, 2)),
        ("c3", 3, *expected_conversion(1, 0)),
    ],
    "conversion_by_segment": EXPECTED_QUERY_RESULTS["conversion_by_segment"],
    "product_viewer_campaigns": EXPECTED_QUERY_RESULTS["top_campaigns_product_viewers"],
    "social_advice": [(2, 6, 0.0, 50.0, False)],
}


def round_if_float(value):
    return round(value, 9) if isinstance(value, float) else value


def normalize_csv_value(value):
    """Normalize numeric values to rounded floats and all other values to their CSV text."""
    text = (
        str(value).lower()
        if isinstance(value, bool)
        else "" if value is None else str(value)
    )
    try:
        return round_if_float(float(text))
    except ValueError:
        return text


def count_normalized_rows(rows, normalize) -> Counter:
    return Counter(tuple(map(normalize, row)) for row in rows)


def run_and_read_reports(
    spark, source_dir: str, output_dir: Path
) -> dict[str, list[list[str]]]:
    def read_csv_records(report_dir: Path) -> list[list[str]]:
        lines_per_file = (
            path.read_text().splitlines()[1:] for path in report_dir.glob("*.csv")
        )
        return [record for lines in lines_per_file for record in csv.reader(lines)]

    analyze(spark, source_dir, str(output_dir))
    version_dir = Path(get_current_version(spark, str(output_dir)))
    return {
        report_dir.name: read_csv_records(report_dir)
        for report_dir in version_dir.iterdir()
    }


@pytest.fixture(scope="module")
def site(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("site"),
        web_sessions=add_line_numbers(
            [dict(zip(SESSION_COLUMNS, row)) for row in SESSIONS]
        ),
        web_hits=[dict(zip(HIT_COLUMNS, row)) for row in HITS],
        score_requests=[
            {"request_id": request_id, "received_at": NEW_YEAR, "body": body}
            for request_id, body in enumerate(REQUESTS)
        ],
    )


@pytest.fixture(scope="module")
def reports(spark, site, tmp_path_factory):
    return run_and_read_reports(spark, site, tmp_path_factory.mktemp("reports"))


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_saved_report_matches_expected_rows(reports, name):
    assert reports.keys() == EXPECTED_REPORTS.keys()
    assert count_normalized_rows(
        reports[name], normalize_csv_value
    ) == count_normalized_rows(EXPECTED_REPORTS[name], normalize_csv_value)


def test_saved_reports_include_all_dimension_values(spark, tmp_path):
    fields = ("session_id", "utm_source", "utm_campaign", "geo_city")
    sessions = add_line_numbers([dict.fromkeys(fields, f"v{n}") for n in range(40)])
    hits = [
        {"session_id": row["session_id"], "hit_page_path": "/cars/"} for row in sessions
    ]
    source_dir = write_tables(tmp_path / "site", web_sessions=sessions, web_hits=hits)
    saved_reports = run_and_read_reports(spark, source_dir, tmp_path / "reports")
    for dimension in ("source", "city", "campaign"):
        assert len(saved_reports[f"conversion_by_{dimension}"]) == 40
    assert (
        len(saved_reports["product_viewer_campaigns"]),
        len(saved_reports["visits_by_category"]),
    ) == (40, 80)
