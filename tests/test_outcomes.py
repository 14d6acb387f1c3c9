from datetime import date

import pytest

from clickyield.schemas import HIT_SCHEMA, SESSION_SCHEMA
from clickyield.store.outcomes import DailyConversion, VisitOutcomes
from clickyield.terms import BusinessTerms
from tests.support import TARGET_ACTION, make_envelope, make_df, inbox, rows

DAYS = [date(2024, 1, day) for day in (1, 2, 3, 4)]


def target(session_id):
    return {"session_id": session_id, "event_action": TARGET_ACTION}


@pytest.fixture
def stored(spark):
    session_dates = zip(["won", "open", "idle"], DAYS)
    visits = [
        {"session_id": session_id, "visit_date": day}
        for session_id, day in session_dates
    ]
    hits = [target("won"), {"session_id": "open"}, target("early")]
    return make_df(spark, SESSION_SCHEMA, visits), make_df(spark, HIT_SCHEMA, hits)


def test_late_hits_update_visits_idempotently(spark, stored, tmp_path):
    outcomes = VisitOutcomes(spark, str(tmp_path), BusinessTerms())
    outcomes.build(*stored)
    late_hits = ["won", target("open"), "open", target("new"), {}]
    files_df = inbox(spark, {"a.json": make_envelope(["new"], late_hits)})
    changes = rows(outcomes.add_late_hits(files_df))
    assert changes == [("open", 1, 3, False, True), ("won", 1, 2, True, True)]
    assert rows(outcomes.add_late_hits(files_df)) == []
    assert rows(outcomes.read()) == [
        ("idle", 0, False),
        ("open", 3, True),
        ("won", 2, True),
    ]


def test_rebuild_resets_applied_file_tracking(spark, stored, tmp_path):
    outcomes = VisitOutcomes(spark, str(tmp_path), BusinessTerms())
    files_df = inbox(spark, {"a.json": make_envelope(hits=["idle"])})
    for _ in range(2):
        outcomes.build(*stored)
        assert rows(outcomes.add_late_hits(files_df)) == [("idle", 0, 1, False, False)]


def test_daily_conversion_upserts_regardless_of_session_and_hit_arrival_order(
    spark, stored, tmp_path
):
    daily = DailyConversion(spark, str(tmp_path), BusinessTerms())
    daily.build(*stored)
    sessions = [
        {"session_id": session_id, "visit_date": "2024-01-04"}
        for session_id in ("early", "idle")
    ]
    late_hits = [target("open"), target("won"), target("next")]
    files_df = inbox(spark, {"a.json": make_envelope(sessions, late_hits)})
    assert rows(daily.add_envelopes(files_df)) == [
        (DAYS[0], 1, 1, 100.0, "unchanged"),
        (DAYS[1], 1, 1, 100.0, "updated"),
        (DAYS[2], 1, 0, 0.0, "unchanged"),
        (DAYS[3], 1, 1, 100.0, "inserted"),
    ]
    assert set(rows(daily.add_envelopes(files_df), "change_kind")) == {("unchanged",)}
    next_files_df = inbox(
        spark,
        {"b.json": make_envelope([{"session_id": "next", "visit_date": "2024-01-03"}])},
    )
    assert rows(daily.add_envelopes(next_files_df))[2] == (
        DAYS[2],
        2,
        1,
        50.0,
        "updated",
    )
