"""Tests for envelope ingestion. The malformed files are synthetic."""

import os
import random

import pytest

from clickyield.jobs import loading
from clickyield.operators import key_conflicts
from clickyield.plans.loads import inbox_ingest_job
from clickyield.plans.scans import envelope_sessions_scan, inbox_quarantine
from clickyield.plans.visits import label_visits, visit_hit_counts
from clickyield.schemas import INBOX_FILE_SCHEMA
from clickyield.sources.folders import list_files, write_files
from clickyield.store.inbox_load import REJECTED_FILES, load_envelopes
from clickyield.store.traffic_store import Load, Store
from tests.support import (
    make_envelope,
    make_df,
    inbox,
    make_inbox_rows,
    rows,
    write_tables,
)

OUTCOME_COLUMNS = (
    "file_name",
    "status",
    "reason",
    "sessions_offered",
    "hits_offered",
    "sessions_inserted",
)


class Folders:
    """Test harness with an inbox, an archive and a store under one root directory."""

    def __init__(self, spark, root):
        self.spark = spark
        self.inbox = root / "in box"
        self.archive = root / "archive"
        self.quarantine = root / "archive-quarantine"
        self.store = Store(spark, str(root / "store"))
        self.inbox.mkdir()
        self.clock = 1_700_000_000

    def deliver(self, bodies):
        for name, body in bodies.items():
            self.clock += 1
            (self.inbox / name).write_bytes(
                body if isinstance(body, bytes) else body.encode()
            )
            os.utime(self.inbox / name, (self.clock, self.clock))

    def drain(self, **options):
        locations = (str(self.inbox), str(self.archive), self.store.location)
        return rows(
            loading.ingest_inbox(self.spark, *locations, **options), *OUTCOME_COLUMNS
        )


@pytest.fixture
def folders(spark, tmp_path):
    return Folders(spark, tmp_path)


def names(directory):
    return sorted(path.name for path in directory.iterdir() if path.is_file())


def fail(*_):
    raise InterruptedError


def test_every_file_is_loaded_quarantined_or_ignored(folders):
    folders.deliver(
        {
            "z.json": make_envelope(["a", "a"], ["a", "b"]),
            "_again.json": make_envelope(["a", "a"], ["a", "b"]),
            "cut.json": '{"sessions": [',
            "empty.json": "",
            "latin.json": b'{"note": "\xe9"}',
            "upload.json.tmp": make_envelope(["c"]),
        }
    )
    assert folders.drain() == [
        ("_again.json", "loaded", None, 2, 2, 0),
        ("cut.json", "rejected", "not_json", 0, 0, 0),
        ("empty.json", "rejected", "not_json", 0, 0, 0),
        ("latin.json", "rejected", "not_json", 0, 0, 0),
        ("upload.json.tmp", "ignored", None, 0, 0, 0),
        ("z.json", "loaded", None, 2, 2, 1),
    ]
    assert names(folders.inbox) == ["upload.json.tmp"]
    assert names(folders.archive) == ["_again.json", "z.json"]
    assert names(folders.quarantine) == ["cut.json", "empty.json", "latin.json"]
    rejected_df = folders.store.tables.read(REJECTED_FILES)
    assert rows(rejected_df, "body") == [(None,), ("",), ('{"sessions": [',)]
    hits = rows(folders.store.hits(with_lineage=True), "id", "source_file")
    assert hits == [
        (1, "z.json"),
        (2, "z.json"),
        (3, "_again.json"),
        (4, "_again.json"),
    ]

    version = folders.store.tables.snapshot().version
    assert folders.drain() == [("upload.json.tmp", "ignored", None, 0, 0, 0)]
    assert folders.store.tables.snapshot().version == version


def test_empty_inbox_is_a_no_op(folders):
    assert folders.drain() == []
    assert folders.store.tables.snapshot().version == 0


def test_reused_file_name_is_loaded_and_archived_with_suffix(folders):
    for session_id in ("a", "b"):
        folders.deliver({"today.json": make_envelope([session_id])})
        assert folders.drain() == [("today.json", "loaded", None, 1, 0, 1)]
    assert names(folders.archive) == ["today.json", "today.json.1"]


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize(
    "stop", [(Load, "append_hits"), (loading, "move_files")], ids=["load", "move"]
)
def test_interrupted_run_resumes_without_data_loss_or_duplicates(
    folders, monkeypatch, stop, strict
):
    folders.deliver({"a.json": make_envelope(["a"], ["a", "a"])})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*stop, fail)
        folders.drain(strict=strict)
    assert folders.store.sessions().count() * 2 == folders.store.hits().count()
    assert folders.drain(strict=strict) == [("a.json", "loaded", None, 1, 2, 1)]
    assert rows(folders.store.sessions(), "session_id") == [("a",)]
    assert rows(folders.store.hits(), "id") == [(1,), (2,)]
    assert (names(folders.inbox), names(folders.archive)) == ([], ["a.json"])


def test_conflicting_file_is_skipped_without_blocking_other_files(folders):
    folders.deliver(
        {
            "1.json": make_envelope(["a"], ["one"]),
            "2.json": make_envelope(["a", "b"], ["two"]),
            "3.json": make_envelope(["b"], ["three"]),
            "4.json": make_envelope(["c", "c"], ["four"]),
            "5.json": make_envelope([], ["five"]),
        }
    )
    assert folders.drain(strict=True) == [
        ("1.json", "loaded", None, 1, 1, 1),
        ("2.json", "conflict", "duplicate_session_id", 0, 0, 0),
        ("3.json", "loaded", None, 1, 1, 1),
        ("4.json", "conflict", "duplicate_session_id", 0, 0, 0),
        ("5.json", "loaded", None, 0, 1, 0),
    ]
    assert rows(folders.store.sessions(), "session_id") == [("a",), ("b",)]
    assert rows(folders.store.hits(), "id", "session_id") == [
        (1, "one"),
        (2, "three"),
        (3, "five"),
    ]
    assert names(folders.archive) == ["1.json", "3.json", "5.json"]


def test_conflicting_file_can_be_retried_in_non_strict_mode(folders):
    files = {"a.json": make_envelope(["a", "a"], ["a"])}
    for strict, status in [(True, "conflict"), (False, "loaded"), (False, "loaded")]:
        folders.deliver(files)
        assert [outcome[1] for outcome in folders.drain(strict=strict)] == [status]
    assert (folders.store.sessions().count(), folders.store.hits().count()) == (1, 1)


def test_arrival_log_sets_load_order_and_tolerates_missing_files(spark, folders):
    folders.deliver(
        {name: make_envelope(["a"]) for name in ("x.json", "y.json", "unlisted.json")}
    )
    arrivals_df = inbox(spark, dict.fromkeys(["gone.json", "y.json", "x.json"]))
    assert folders.drain(arrivals=arrivals_df) == [
        ("x.json", "loaded", None, 1, 0, 0),
        ("y.json", "loaded", None, 1, 0, 1),
    ]
    assert names(folders.inbox) == ["unlisted.json"]


def test_scans_do_not_consume_pending_files(spark, folders):
    folders.deliver({"good.json": make_envelope(["a"]), "bad.json": "[]"})
    assert rows(inbox_quarantine(spark, str(folders.inbox))) == [
        ("bad.json", "bad_shape")
    ]
    assert rows(envelope_sessions_scan(spark, str(folders.inbox)), "session_id") == [
        ("a",)
    ]
    assert names(folders.inbox) == ["bad.json", "good.json"]


def generate_session_id_lists(seed):
    rng = random.Random(seed)
    return [
        [str(rng.randrange(150)) for _ in range(rng.randint(1, 3))] for _ in range(120)
    ]


@pytest.mark.parametrize(
    ("files", "claims_per_task"),
    [
        (generate_session_id_lists(1), 8),
        (generate_session_id_lists(2), 1_000),
        ([[f"k{n}", f"k{n + 1}"] for n in range(3_000)], 2_000),
        ([["hot", "hot"], *(["hot", f"own{n // 2}"] for n in range(300))], 100),
    ],
    ids=["tangle over many tasks", "tangle in one task", "long chain", "hot id"],
)
def test_conflict_detection_matches_sequential_processing(
    spark, monkeypatch, files, claims_per_task
):
    monkeypatch.setattr(key_conflicts, "CLAIMS_PER_TASK", claims_per_task)
    existing_ids = {"0", "1", "2"}
    existing_df = make_df(
        spark, "session_id string", [(session_id,) for session_id in existing_ids]
    )
    expected = []
    for i, ids in enumerate(files):
        if len(set(ids)) < len(ids) or existing_ids.intersection(ids):
            expected.append((f"f{i}",))
        else:
            existing_ids.update(ids)
    incoming_rows = [
        (i, f"f{i}", session_id) for i, ids in enumerate(files) for session_id in ids
    ]
    incoming_df = make_df(
        spark, "turn int, file string, session_id string", incoming_rows
    )
    conflicts_df = key_conflicts.find_conflicting_files(
        incoming_df, existing_df, ["turn", "file"]
    )
    assert rows(conflicts_df) == sorted(expected)


@pytest.mark.parametrize("strict", [False, True])
def test_incremental_loads_match_single_load(spark, tmp_path, strict):
    files = make_inbox_rows(
        {
            f"{n}.json": make_envelope(ids, ids)
            for n, ids in enumerate(generate_session_id_lists(3))
        }
    )

    def load_batches(store_name, *batches):
        store = Store(spark, str(tmp_path / store_name))
        report = []
        for batch in batches:
            outcomes_df = load_envelopes(
                store, make_df(spark, INBOX_FILE_SCHEMA, batch), strict
            )
            report += rows(outcomes_df, *OUTCOME_COLUMNS)
        tables = store.contents(with_lineage=True).values()
        stored_rows = [rows(table.drop("created_at")) for table in tables]
        return sorted(report), stored_rows

    assert load_batches("at once", files) == load_batches(
        "in turn", files[:50], files[50:]
    )


def test_write_files_prevents_path_traversal(spark, tmp_path):
    write_files(inbox(spark, {"../escape.json": "{}"}), str(tmp_path / "inbox"))
    assert (names(tmp_path), len(names(tmp_path / "inbox"))) == ([], 1)


def test_unusual_file_names_do_not_fail_ingestion(spark, tmp_path):
    statuses = {
        "2025/01/a.json": "loaded",
        "n" * 300 + ".json": "loaded",
        "bad/.json": "rejected",
    }
    statuses |= dict.fromkeys(["quarantine", "", ".."], "ignored")
    files = make_inbox_rows(
        {name: "[" if "bad" in name else make_envelope([name]) for name in statuses}
    )
    report_df = inbox_ingest_job(
        spark, write_tables(tmp_path, inbox_files=files, web_sessions=[])
    )
    assert dict(rows(report_df, "file_name", "status")) == statuses


def test_file_listing_is_materialized_in_chunks(spark, folders, monkeypatch):
    folders.deliver({f"_{i}.json": "" for i in range(30)})
    (folders.inbox / "subfolder.json").mkdir()
    local_df = list_files(spark, str(folders.inbox))
    assert [name for name, _ in rows(local_df)] == names(folders.inbox)

    monkeypatch.setattr("clickyield.sources.folders.LISTING_PAGE", 10)
    mount_key = "fs.viewfs.mounttable.remote.link./drop"
    spark._jsc.hadoopConfiguration().set(mount_key, folders.inbox.parent.as_uri())
    paginated_df = list_files(spark, "viewfs://remote/drop/in box")
    assert rows(paginated_df) == rows(local_df)
    assert min(len(local_df.inputFiles()), len(paginated_df.inputFiles())) >= 3
