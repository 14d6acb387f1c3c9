"""Test shuffling and partitioning when loading the store. All data is synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from clickyield.jobs.loading import set_up_store
from clickyield.schemas import HIT_SCHEMA
from clickyield.store.traffic_store import Layout
from tests.support import add_line_numbers, rows, write_tables

FILES, HITS_PER_FILE = 4, 15_000
# One bot session has a third of the hits, some IDs are null or empty, and every hit is duplicated.
SESSION_IDS = [
    ("robot", "robot", None, "", f"s{n // 60}", f"s{n // 60}")[n // 2 % 6]
    for n in range(FILES * HITS_PER_FILE)
]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    table_dir = tmp_path_factory.mktemp("source") / "web_hits.parquet"
    table_dir.mkdir()
    hits = pa.Table.from_pylist(
        [{"session_id": key} for key in SESSION_IDS], to_arrow_schema(HIT_SCHEMA)
    )
    for n in range(FILES):
        pq.write_table(
            hits.slice(n * HITS_PER_FILE, HITS_PER_FILE), table_dir / f"{n}.parquet"
        )
    return str(table_dir.parent)


def get_write_plan(write_plans: dict[str, str], table_dir: Path) -> str:
    [plan] = (
        plan for location, plan in write_plans.items() if f"{table_dir}/" in location
    )
    return plan


def get_max_rows_per_task(table_dir: Path) -> int:
    rows_per_task = Counter()
    for path in table_dir.rglob("*.parquet"):
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    return max(rows_per_task.values())


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_hits_with_enough_input_splits_are_written_without_shuffle(
    spark, source, tmp_path, written
):
    store = set_up_store(spark, str(tmp_path), source, ["hits"])
    assert "rangepartitioning" not in get_write_plan(written, tmp_path / "hits")
    assert rows(store.hits(), "id", "session_id") == list(
        enumerate(SESSION_IDS, start=1)
    )
    for path in tmp_path.rglob("*.parquet"):
        session_ids = pq.read_table(path)["session_id"].drop_null().to_pylist()
        assert session_ids == sorted(session_ids)


def test_hits_per_task_do_not_exceed_shuffle_partition_size(
    spark, source, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "6")
    set_up_store(spark, str(tmp_path), source, ["hits"])
    assert get_max_rows_per_task(tmp_path) <= len(SESSION_IDS) / 6


def test_session_lookup_skips_non_matching_files(spark, source, tmp_path, configure):
    # Rule out dictionary filtering: large files have too many IDs for dictionary encoding.
    configure("parquet.enable.dictionary", "false")
    store = set_up_store(spark, str(tmp_path), source, ["hits"])
    ids_per_file = [
        pq.read_table(path)["session_id"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert store.hits_of_session("s500").count() == SESSION_IDS.count("s500")
    assert count_scanned_rows(store.hits_of_session("s500")) == sum(
        len(ids) for ids in ids_per_file if "s500" in ids
    )


@pytest.mark.parametrize("too_many", ["passes", "subfolders", "files"])
def test_hits_are_range_partitioned_when_direct_write_is_too_costly(
    spark, source, tmp_path, written, configure, request, too_many
):
    if too_many == "passes":
        configure("spark.sql.shuffle.partitions", "40")
    if too_many == "files":
        request.getfixturevalue("as_on_a_cluster")
    layout = Layout(session_buckets=40 if too_many == "subfolders" else 2)
    store = set_up_store(spark, str(tmp_path), source, ["hits"], layout)
    assert "rangepartitioning" in get_write_plan(written, tmp_path / "hits")
    assert rows(store.hits(), "id", "session_id") == list(
        enumerate(SESSION_IDS, start=1)
    )


def test_sessions_are_balanced_across_tasks_without_sampling(spark, tmp_path, written):
    def make_session(session_id, month, utm_source):
        visit_date = month and date(2024, month, 1)
        return {
            "session_id": session_id,
            "visit_date": visit_date,
            "utm_source": utm_source,
        }

    visits = [make_session(f"s{n}", 1 + n % 3, f"u{n % 7}") for n in range(2_000)]
    visits += [make_session(f"busy{n}", 4, "campaign") for n in range(2_000)]
    visits += [
        make_session("", None, ""),
        make_session("bare", None, None),
        make_session("robot", 5, None),
    ]
    dropped_visits = (
        [make_session("robot", 6, "late")] * 4_000
        + [make_session(None, 7, "u1")] * 2_000
        + visits[:9]
    )
    source_dir = write_tables(
        tmp_path / "source", web_sessions=add_line_numbers(visits + dropped_visits)
    )
    store = set_up_store(spark, str(tmp_path), source_dir, ["sessions"])

    table_dir = tmp_path / "sessions"
    assert "rangepartitioning" not in get_write_plan(written, table_dir)
    stored_rows = rows(store.sessions(), "session_id", "visit_date", "utm_source")
    assert stored_rows == sorted(tuple(visit.values()) for visit in visits)
    assert get_max_rows_per_task(table_dir) < 1.25 * len(visits) / 8
    files = list(table_dir.rglob("*.parquet"))
    assert len(files) < len({path.parent for path in files}) + 8


@pytest.mark.parametrize("sessions", [[], [{}, {"utm_source": "u"}]])
def test_sessions_without_ids_produce_empty_table(spark, tmp_path, sessions):
    source_dir = write_tables(
        tmp_path / "source", web_sessions=add_line_numbers(sessions)
    )
    assert (
        set_up_store(spark, str(tmp_path), source_dir, ["sessions"])
        .sessions()
        .isEmpty()
    )
