"""Test that streaming jobs match batch results across micro-batch boundaries and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickyield.plans import streams_sql
from clickyield.sources.tables import SCHEMAS, read_table, read_terms
from clickyield.store.commits import CommitLog
from clickyield.store.inbox_load import REJECTED_FILES, load_envelopes
from clickyield.store.table_set import TableSet
from clickyield.store.traffic_store import Store
from clickyield.streaming import conversion, hits, inbox, requests, sessions
from clickyield.streaming.replay import replay_in_order
from clickyield.streaming.runner import (
    STATE_SETTINGS,
    read_parquet_stream,
    start_foreach_batch,
)
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_envelope,
    make_inbox_rows,
    rows,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("tables"), seed=2)


@pytest.fixture(scope="module")
def terms(spark, data_dir):
    return read_terms(spark, data_dir)


@pytest.fixture
def in_batches(spark, data_dir, tmp_path):
    """Return a function that streams a table in micro-batches."""

    def make_stream(table_name, num_batches=3, order=()):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        table = table.sort_by(list(order)) if order else table
        input_dir = tmp_path / table_name
        batch_size = -(-len(table) // num_batches)
        input_dir.mkdir()
        for batch_id in range(num_batches):
            pq.write_table(
                table.slice(batch_id * batch_size, batch_size),
                input_dir / f"{batch_id}.parquet",
            )
            os.utime(input_dir / f"{batch_id}.parquet", (1_700_000_000 + batch_id,) * 2)
        return read_parquet_stream(
            spark, str(input_dir), SCHEMAS[table_name], bytes_per_batch=1
        )

    return make_stream


@pytest.fixture
def run_with_stops(monkeypatch):
    """Return a runner that fails and restarts a job just before and just after its second commit."""

    def run(start_query):
        original_add, attempts = CommitLog.add, []

        def add_with_failures(log, version, record):
            attempts.append(version)
            if len(attempts) != 2:
                original_add(log, version, record)
            if len(attempts) in (2, 3):
                raise InterruptedError

        monkeypatch.setattr(CommitLog, "add", add_with_failures)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                start_query().awaitTermination()
        start_query().awaitTermination()
        assert attempts == [1, 2, 2, 3]

    return run


@pytest.fixture
def tables(spark, tmp_path):
    return TableSet(spark, str(tmp_path / "out"))


def test_session_deduplication(data_dir, tables, in_batches, run_with_stops):
    stream = in_batches("web_sessions", order=[("line_no", "ascending")])
    run_with_stops(lambda: sessions.deduplicate_session_stream(stream, tables.location))
    deduplicated_df = tables.read(sessions.DEDUPLICATED_SESSIONS)
    assert_matches_sql(deduplicated_df, data_dir, streams_sql.STREAM_SESSION_DEDUP)
    null_id_df = tables.read(sessions.SESSIONS_WITHOUT_ID)
    assert_matches_sql(
        null_id_df, data_dir, "SELECT * FROM web_sessions WHERE session_id IS NULL"
    )


def test_session_outcomes(spark, data_dir, terms, tables, in_batches, run_with_stops):
    stream = in_batches("web_hits")
    run_with_stops(lambda: hits.track_session_outcomes(stream, terms, tables.location))
    outcomes_df = tables.read(hits.SESSION_OUTCOMES)
    assert_matches_sql(outcomes_df, data_dir, streams_sql.STREAM_SESSION_OUTCOMES)
    assert list(
        Path(tables.location).rglob("*.changelog")
    ), "the state should be kept in RocksDB"
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_daily_target_hits(data_dir, terms, tables, in_batches, run_with_stops):
    stream = in_batches("web_hits")
    run_with_stops(lambda: hits.track_daily_target_hits(stream, terms, tables.location))
    daily_df = tables.read(hits.DAILY_TARGET_HITS)
    assert_matches_sql(daily_df, data_dir, streams_sql.STREAM_DAILY_TARGET_HITS)


@pytest.mark.parametrize(
    ("session_batches", "direction", "hit_batches"),
    [(3, "ascending", 1), (1, "ascending", 3), (3, "descending", 3)],
    ids=["hits first", "sessions first", "sessions out of order"],
)
def test_source_conversion(
    spark,
    data_dir,
    terms,
    tables,
    in_batches,
    run_with_stops,
    session_batches,
    direction,
    hit_batches,
):
    session_stream = in_batches(
        "web_sessions", session_batches, [("line_no", direction)]
    )
    hit_stream = in_batches("web_hits", hit_batches)
    run_with_stops(
        lambda: conversion.track_source_conversion(
            session_stream, hit_stream, terms, tables.location
        )
    )
    conversion_df = conversion.read_source_conversion(spark, tables.location)
    assert_matches_sql(conversion_df, data_dir, streams_sql.STREAM_SOURCE_CONVERSION)


def test_request_health(data_dir, tables, in_batches, run_with_stops):
    stream = in_batches("score_requests")
    run_with_stops(lambda: requests.track_request_health(stream, tables.location))
    hourly_df = tables.read(requests.HOURLY_HEALTH)
    assert_matches_sql(hourly_df, data_dir, streams_sql.STREAM_REQUEST_HEALTH)


def test_fails_when_checkpoint_is_older_than_tables(tables, in_batches):
    with tables.change() as transaction:
        transaction.marks["batch_no"] = 5
    query = requests.track_request_health(in_batches("score_requests"), tables.location)
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        query.awaitTermination()


def test_streaming_ingestion_matches_batch_load(
    spark, data_dir, tmp_path, in_batches, run_with_stops
):
    batch_store, stream_store = (
        Store(spark, str(tmp_path / name)) for name in ("whole", "streamed")
    )
    load_envelopes(batch_store, read_table(spark, data_dir, "inbox_files"))
    arrival_order = [("arrived_at", "ascending"), ("file_name", "ascending")]
    file_stream = in_batches("inbox_files", order=arrival_order)
    run_with_stops(lambda: inbox.ingest_envelope_stream(file_stream, stream_store))
    for name, expected_df in batch_store.contents(with_lineage=True).items():
        actual_df = stream_store.contents(with_lineage=True)[name]
        assert rows(actual_df.drop("created_at")) == rows(
            expected_df.drop("created_at")
        )
    assert rows(stream_store.tables.read(REJECTED_FILES)) == rows(
        batch_store.tables.read(REJECTED_FILES)
    )


def test_duplicate_file_in_same_batch_is_loaded_once(spark, tmp_path):
    original = make_inbox_rows({"a.json": make_envelope(["a"], ["a"])})
    corrected = make_inbox_rows({"a.json": make_envelope(["b"])})
    landing_dir = write_tables(
        tmp_path / "landing", inbox_files=original + original + corrected
    )
    file_stream = read_parquet_stream(spark, landing_dir, SCHEMAS["inbox_files"])
    store = Store(spark, str(tmp_path / "store"))
    inbox.ingest_envelope_stream(file_stream, store).awaitTermination()
    assert (store.sessions().count(), store.hits().count()) == (2, 1)


def test_running_stream_ingests_new_files(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    store = Store(spark, str(tmp_path / "store"))
    inbox_dir.mkdir()
    file_stream = inbox.read_envelope_stream(spark, str(inbox_dir))
    bodies = {
        "a b+c.json": make_envelope(["a"], ["b"]),
        "d.json": make_envelope(["a", "b"]),
    }
    query = inbox.ingest_envelope_stream(file_stream, store, every="1 second")
    try:
        for name, body in bodies.items():
            (inbox_dir / "upload.tmp").write_text(body)
            (inbox_dir / "upload.tmp").rename(inbox_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    actual = rows(store.sessions(with_lineage=True), "session_id", "source_file")
    assert actual == [("a", "a b+c.json"), ("b", "d.json")]


def test_replay_emits_ascending_ranges_and_keeps_ties_in_same_batch(spark, tmp_path):
    df = spark.range(300, numPartitions=4).selectExpr(
        "id", "(id * 37) % 100 AS position"
    )
    batches = []

    def start_query(stream):
        return start_foreach_batch(
            stream,
            str(tmp_path),
            lambda batch_df, _: batches.append(rows(batch_df, "position")),
        )

    replay_in_order(df, F.col("position"), start_query, deliveries=3)
    assert len(batches) == 3
    assert [row for batch in batches for row in batch] == rows(df, "position")
    assert all(
        previous[-1] < current[0] for previous, current in zip(batches, batches[1:])
    )


@pytest.mark.parametrize(("size", "batches"), [(90, 1), (390, 4)])
def test_replay_batch_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, size, batches
):
    monkeypatch.setattr("clickyield.streaming.runner.BATCH_BYTES_PER_PARTITION", 400)
    batch_sizes = []

    def start_query(stream):
        return start_foreach_batch(
            stream,
            str(tmp_path),
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
        )

    replay_in_order(spark.range(size), F.col("id"), start_query)
    assert (len(batch_sizes), sum(batch_sizes)) == (batches, size)


def test_resumed_stream_ingests_file_with_old_modification_time(
    spark, terms, tables, tmp_path
):
    landing_dir = tmp_path / "landing"
    for session_id, file_times in [("fresh", None), ("restored", (86_400, 86_400))]:
        write_tables(landing_dir, web_hits=[{"session_id": session_id}])
        os.utime(
            (landing_dir / "web_hits.parquet").rename(
                landing_dir / f"{session_id}.parquet"
            ),
            file_times,
        )
        stream = read_parquet_stream(spark, str(landing_dir), SCHEMAS["web_hits"])
        hits.track_session_outcomes(stream, terms, tables.location).awaitTermination()
    assert rows(tables.read(hits.SESSION_OUTCOMES), "session_id") == [
        ("fresh",),
        ("restored",),
    ]


def test_watch_inbox_loads_files_skipped_by_file_source(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    store = Store(spark, str(tmp_path / "store"))
    inbox_dir.mkdir()
    first, reused, hidden = (
        make_envelope(hits=[name]) for name in ("first", "reused", "hidden")
    )
    for new_files in (
        {"a.json": first},
        {"a.json": reused, "_b.json": hidden, "c.json": ""},
        {},
    ):
        for name, body in new_files.items():
            (inbox_dir / name).write_text(body)
        inbox.watch_inbox(store, str(inbox_dir))
    assert rows(store.hits(), "session_id") == [("first",), ("hidden",), ("reused",)]
    assert rows(store.tables.read(REJECTED_FILES), "file_name") == [("c.json",)]
