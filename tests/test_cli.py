"""End-to-end CLI tests, from raw files to reports and predictions. All files are synthetic."""

import csv
import json
import re
from pathlib import Path

import pytest

from clickyield.cli import main
from clickyield.store.commits import get_current_version
from tests.support import NEW_YEAR, TARGET_ACTION, make_envelope, write_tables


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command, asserts success and returns its stdout."""

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def exports(tmp_path):
    """Write CSV exports with 200 visits, of which 30 organic and 15 paid visits convert."""
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    sessions = [
        f"s{n},{'organic' if n < 100 else 'cpc'},2024-01-15\n" for n in [*range(200), 0]
    ]
    (export_dir / "sessions.csv").write_text(
        "session_id,utm_medium,visit_date\n" + "".join(sessions)
    )
    hits = [f"{TARGET_ACTION},s{n}\nview,s{n + 100}\n" for n in range(70, 115)]
    (export_dir / "hits.csv").write_text("event_action,session_id\n" + "".join(hits))
    return export_dir


def read_csv_records(csv_dir) -> list[dict]:
    files = sorted(Path(csv_dir).glob("*.csv"))
    return [
        record
        for path in files
        for record in csv.DictReader(path.read_text().splitlines())
    ]


def test_analyze_publishes_all_reports(spark, run, exports, tmp_path):
    run("analyze", exports, tmp_path / "out")
    version_dir = Path(get_current_version(spark, str(tmp_path / "out")))
    [summary] = read_csv_records(version_dir / "summary")
    assert list(summary.values()) == ["200", "45", "22.5", "true", "", ""]
    assert (
        read_csv_records(version_dir / "duplicate_sessions")[0]["duplicate_rows"] == "1"
    )
    assert read_csv_records(version_dir / "visits_by_month") == [
        {"visit_period": "2024-01", "visits": "200"}
    ]
    assert len(read_csv_records(version_dir / "correlations")) == 25
    assert len(list(version_dir.glob("*/_SUCCESS"))) == 15


def test_export_replaces_previous_version_and_accepts_custom_terms(
    spark, run, exports, tmp_path
):
    def count_conversions(csv_dir):
        return sum(
            record["converted"] == "true" for record in read_csv_records(csv_dir)
        )

    assert count_conversions(run("export-csv", exports, tmp_path / "out")) == 45
    view_terms = [{"term_id": 1, "list_name": "target_action", "term": "view"}]
    terms_path = f"{write_tables(tmp_path / 'terms', business_terms=view_terms)}/business_terms.parquet"
    run("export-csv", exports, tmp_path / "out", "--terms", terms_path)
    assert count_conversions(get_current_version(spark, str(tmp_path / "out"))) == 30


def test_load_ingest_report_train_and_score(run, exports, tmp_path):
    store = tmp_path / "store"
    inbox = tmp_path / "inbox"
    model = tmp_path / "model"
    inbox.mkdir()
    visit = {"session_id": "new"}
    late_hit = {"session_id": "s0", "event_action": TARGET_ACTION}
    (inbox / "today.json").write_text(make_envelope([visit], [late_hit]))

    assert "created_at" in run("setup", store)
    run("bulk-load", exports, store)
    assert "loaded" in run("ingest", inbox, tmp_path / "archive", store)
    run("compact", store)
    run("bulk-load", exports, store)
    run("query", "overall_conversion", store, "--csv", tmp_path / "overall")
    [overall] = read_csv_records(tmp_path / "overall")
    assert (overall["visits"], overall["conversions"]) == ("201", "46")

    assert "random_forest" in run("train", store, model)
    assert json.loads(run("health", model))["model_loaded"]
    assert json.loads(run("predict", model, '{"utm_medium": "organic"}'))[
        "will_convert"
    ]
    requests = [{"request_id": 1, "received_at": NEW_YEAR, "body": "[]"}]
    requests_path = f"{write_tables(tmp_path / 'log', score_requests=requests)}/score_requests.parquet"
    assert "bad_body" in run("score", model, requests_path, tmp_path / "answers")


def test_label_reports_record_counts(run, exports, tmp_path):
    output_dir = tmp_path / "labelled"
    assert json.loads(
        run("label", exports / "sessions.csv", exports / "hits.csv", output_dir)
    ) == {
        "session_records": 201,
        "hit_records": 90,
        "sessions_without_id": 0,
        "repeated_sessions": 1,
        "visits": 200,
    }


def test_calibration_lowers_overestimated_probability(run, generated_tables, tmp_path):
    model = tmp_path / "model"
    run("train", generated_tables, model)
    run("calibrate", generated_tables, model)
    prediction = json.loads(run("predict", model, '{"utm_medium": "organic"}'))
    assert 0 <= prediction["calibrated_probability"] < prediction["probability"]


def test_watch_ingests_each_file_once_and_eventually_archives_it(
    run, configure, tmp_path
):
    configure("spark.sql.streaming.fileSource.cleaner.numThreads", "0")
    store = tmp_path / "store"
    inbox = tmp_path / "inbox"
    archive = tmp_path / "archive"
    inbox.mkdir()
    for name in "abc":
        (inbox / f"{name}.json").write_text(make_envelope([name], [name]))
        run("watch", inbox, store, "--archive", archive)
    run("query", "visit_hit_counts", store, "--csv", tmp_path / "counts")
    assert [
        visit["total_events"] for visit in read_csv_records(tmp_path / "counts")
    ] == ["1"] * 3
    assert list(archive.rglob("a.json"))


@pytest.mark.parametrize(
    "command", [["health"], ["compact"], ["query", "label_visits"]]
)
def test_invalid_path_fails_with_single_line_error(spark, capsys, tmp_path, command):
    assert main([*command, str(tmp_path)]) == 1
    [message] = capsys.readouterr().err.splitlines()
    assert str(tmp_path) in message
