from datetime import date, timedelta

import pytest

from clickyield.plans import reports, reports_sql
from tests.support import (
    TARGET_ACTION,
    assert_matches_sql,
    add_line_numbers,
    rows,
    write_tables,
)

TERM_ROWS = [{"term_id": 1, "list_name": "target_action", "term": TARGET_ACTION}]


def write_traffic_tables(data_dir, visits: list[tuple]) -> str:
    """Write input tables from (client ID, day offset, visit number, source, converted) tuples."""
    sessions, hits = [], []
    for session_id, (
        client_id,
        day_offset,
        visit_number,
        source,
        converted,
    ) in enumerate(visits):
        visit_date = (
            None if day_offset is None else date(2024, 1, 1) + timedelta(day_offset)
        )
        fields = {
            "client_id": client_id,
            "visit_date": visit_date,
            "visit_number": visit_number,
        }
        sessions.append({"session_id": str(session_id), "utm_source": source, **fields})
        hits += [
            {"session_id": str(session_id), "event_action": TARGET_ACTION}
        ] * converted
    return write_tables(
        data_dir,
        web_sessions=add_line_numbers(sessions),
        web_hits=hits,
        business_terms=TERM_ROWS,
    )


def test_splits_journeys_at_conversions_and_attributes_credit(spark, tmp_path):
    visits = [
        ("ann", 2, None, "mail", True),
        ("ann", 2, 7, "ads", False),
        ("ann", 1, 9, "ads", False),
        ("ann", 1, 9, "", False),
        ("ann", 3, 1, None, False),
        ("ann", 4, 1, "unknown", True),
        ("ann", 5, 1, "late", False),
        ("ann", None, 1, "undated", True),
        (None, 1, 1, "ads", False),
        (None, 2, 2, "mail", True),
        ("bob", 1, 1, "ads", False),
    ]
    assert rows(
        reports.source_attribution_job(spark, write_traffic_tables(tmp_path, visits))
    ) == [
        ("", 1, 0, 0, 1, 0.25),
        ("ads", 4, 1, 0, 1, 0.5),
        ("late", 1, 0, 0, 0, 0.0),
        ("mail", 2, 1, 2, 0, 1.25),
        ("undated", 1, 1, 1, 0, 1.0),
        ("unknown", 2, 1, 1, 1, 1.0),
    ]


def test_attributes_skewed_client_journeys_across_partitions(
    spark, tmp_path, as_on_a_cluster
):
    visits = [
        ("robot", n % 50, n % 7 or None, f"s{n % 11}", n % 997 == 40)
        for n in range(3000)
    ]
    data_dir = write_traffic_tables(tmp_path, visits)
    result_df = reports.source_attribution_job(spark, data_dir)
    assert_matches_sql(result_df, data_dir, reports_sql.SOURCE_ATTRIBUTION_JOB)
    totals = (
        result_df.groupBy().sum("first_touch", "last_touch", "linear_credit").first()
    )
    assert tuple(totals) == pytest.approx((3, 3, 3))
