"""Tests for training, persistence and scoring on synthetic visits with known conversion rates."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from clickyield.jobs.scoring import score_requests
from clickyield.models.bundle import BundleError
from clickyield.models.codes import CategoryEncoder
from clickyield.plans import features, scoring
from clickyield.schemas import SESSION_SCHEMA
from clickyield.sources.tables import read_table, table_location
from clickyield.store.commits import get_current_version
from clickyield.streaming.requests import RESPONSES, score_request_stream
from tests.support import (
    NEW_YEAR,
    TARGET_ACTION,
    make_envelope,
    make_df,
    inbox,
    make_inbox_rows,
    add_line_numbers,
    pairwise_auc,
    rows,
    write_tables,
)

VISIT = {
    "visit_date": date(2024, 5, 8),
    "visit_time": "14:30:00",
    "visit_number": 3,
    "device_category": "desktop",
    "utm_medium": "organic",
    "geo_city": "city1",
}
REQUEST = {name: VISIT[name] for name in list(VISIT)[2:]} | {
    "visit_hour": 14,
    "visit_dayofweek": 2,
}
REQUEST_BODIES = [
    json.dumps(REQUEST),
    json.dumps(
        REQUEST | {"utm_source": None, "geo_country": "unknown", "visit_hour": "14"}
    ),
    json.dumps(REQUEST | {"utm_medium": "cpc", "device_category": "mobile"}),
    json.dumps({"geo_city": "never seen"}),
    json.dumps({"visit_hour": None}),
    "not json",
]


def generate_synthetic_traffic(num_visits: int, label_fn=None) -> dict[str, list[dict]]:
    """Generate traffic where organic and desktop visits convert more often.

    Converted visits have more hits on average.
    """
    rng, sessions, hits = random.Random(7), [], []
    for i in range(num_visits):
        session = {
            "session_id": f"s{i}",
            "visit_date": date(2024, 1, 1) + timedelta(i % 120) if i % 50 else None,
            "visit_time": rng.choice([None, "bad", f"{rng.randrange(24)}:00:00"]),
            "visit_number": rng.choice([None, -1, 1, 1, 2, 9]),
            "device_category": rng.choice([None, "mobile", "mobile", "desktop"]),
            "utm_medium": rng.choice([None, "organic", "cpc", "banner"]),
            "geo_city": f"city{int(rng.paretovariate(0.6))}",
        }
        conversion_rate = 0.02 + 0.5 * (session["utm_medium"] == "organic")
        conversion_rate += 0.2 * (session["device_category"] == "desktop")
        converted = label_fn(i) if label_fn else rng.random() < conversion_rate
        actions = ["view"] * rng.randrange(4 + 4 * converted) + [
            TARGET_ACTION
        ] * converted
        sessions.append(session)
        hits += [{"session_id": f"s{i}", "event_action": action} for action in actions]
    return {"web_sessions": add_line_numbers(sessions), "web_hits": hits}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    late_hits = [
        {"session_id": session_id, "event_action": TARGET_ACTION}
        for session_id in ("new", "stranger")
    ]
    return write_tables(
        tmp_path_factory.mktemp("traffic"),
        **generate_synthetic_traffic(1_500),
        inbox_files=make_inbox_rows(
            {"a.json": make_envelope(["s1", "new", "new", "other"], late_hits)}
        ),
        score_requests=[
            {"request_id": request_id, "received_at": NEW_YEAR, "body": body}
            for request_id, body in enumerate(REQUEST_BODIES)
        ],
    )


@pytest.fixture(scope="module")
def matrix(spark, data_dir):
    return {
        row.session_id: row for row in features.features_full(spark, data_dir).collect()
    }


@pytest.fixture(scope="module")
def model_location(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


def read_report(spark, location, name):
    version_dir = get_current_version(spark, f"{location}/reports")
    return spark.read.csv(
        f"{version_dir}/{name}", header=True, inferSchema=True
    ).collect()


def compute_baseline_auc(matrix, feature, session_ids):
    return pairwise_auc(
        [(matrix[key][feature], matrix[key].target) for key in session_ids]
    )


@pytest.mark.parametrize("limit", [1 << 20, -1], ids=["broadcast", "shuffled"])
def test_encoder_orders_by_code_point_and_maps_unseen_values_to_next_index(
    spark, monkeypatch, limit
):
    monkeypatch.setattr("clickyield.operators.joins.BROADCAST_LIMIT_BYTES", limit)

    def make_visits(*cities):
        return make_df(spark, SESSION_SCHEMA, [{"geo_city": city} for city in cities])

    encoder = CategoryEncoder.fit(make_visits("b", "Z", "(none)", None, "b"))
    encoded_df = encoder.encode(make_visits("b", "Z", "(none)", None, "unknown", "new"))
    expected = {"b": 2, "Z": 1, "(none)": 0, None: 3, "unknown": 3, "new": 4}
    assert dict(rows(encoded_df, "geo_city", "geo_city_enc")) == expected


def test_scoring_without_model_raises_and_writes_no_output(spark, data_dir, tmp_path):
    requests_path = table_location(data_dir, "score_requests")
    with pytest.raises(BundleError):
        score_requests(
            spark, str(tmp_path / "model"), requests_path, str(tmp_path / "out")
        )
    assert not list(tmp_path.iterdir())
