"""Store setup and ingestion queries. Each query starts from a new store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.jobs.loading import bulk_load, ingest_inbox, set_up_store
from clickyield.operators.conversion import compute_conversion_rates
from clickyield.operators.frames import create_empty_df, union_all
from clickyield.schemas import HIT_FIELDS, SESSION_FIELDS
from clickyield.scratch import materialize, new_scratch_path, scratch_scope
from clickyield.session import run_concurrently
from clickyield.sources.csv_exports import open_exports
from clickyield.sources.envelopes import FILE_ORDER, RECORD_ORDER, check_files, unpack
from clickyield.sources.folders import write_files
from clickyield.sources.tables import read_table, read_terms
from clickyield.store.bulk_load import load_exports
from clickyield.store.inbox_load import load_envelopes
from clickyield.store.traffic_store import KeyConflictError, Store
from clickyield.traffic import StoredTraffic

KEY_CONFLICTS_SCHEMA = "session_id string, offers bigint, file_count bigint, first_file string, already_stored boolean"


def _prepare_store_and_pending_records(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[Store, DataFrame]:
    """Return a new store with `table` populated, and that table's records from valid inbox files."""
    files = read_table(spark, data_dir, "inbox_files")
    store, pending_records = run_concurrently(
        spark,
        [
            lambda: set_up_store(
                spark, new_scratch_path(spark, "store"), data_dir, [table]
            ),
            lambda: materialize(unpack(check_files(files), table)),
        ],
    )
    return store, pending_records


def store_setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run store setup twice and return the audit of every stored column."""
    store_path = new_scratch_path(spark, "store")
    set_up_store(spark, store_path, data_dir)
    return set_up_store(spark, store_path, data_dir).audit()


def store_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored table's row count and three arbitrary rows as a post-load sanity check."""
    return set_up_store(spark, new_scratch_path(spark, "store"), data_dir).overview()


def lookup_ready_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per lookup key: hits by session, and sessions by date and by source."""
    store = set_up_store(spark, new_scratch_path(spark, "store"), data_dir)
    sessions, hits = store.sessions(), store.hits()
    lookups = {
        "hits_by_session": hits.select("session_id"),
        "sessions_by_date": sessions.select(F.col("visit_date").cast("string")),
        "sessions_by_source": sessions.select("utm_source"),
    }
    return union_all(
        keys_df.toDF("lookup_value")
        .dropna()
        .groupBy(F.lit(name).alias("lookup_name"), "lookup_value")
        .agg(F.count("*").alias("row_count"))
        for name, keys_df in lookups.items()
    )


def csv_bulk_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial CSV bulk load and count stored, rejected and duplicate records per file."""
    return bulk_load(spark, data_dir, new_scratch_path(spark, "store"))


def sessions_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions table after an insert-only merge of the pending sessions."""
    store, pending_sessions = _prepare_store_and_pending_records(
        spark, data_dir, "sessions"
    )
    with scratch_scope(), store.load() as load:
        load.insert_sessions(pending_sessions, RECORD_ORDER)
    return store.sessions(with_lineage=True).select(
        *SESSION_FIELDS, "source_file", "created_at"
    )


def hits_append_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending hits and return them, with ids continuing the sequence in arrival order."""
    store, pending_hits = _prepare_store_and_pending_records(spark, data_dir, "hits")
    last_id = store.last_hit_id()
    with scratch_scope(), store.load() as load:
        load.append_hits(pending_hits, FILE_ORDER)
    appended = store.hits(with_lineage=True).filter(F.col("id") > last_id)
    return appended.select(
        "id", "source_file", *HIT_FIELDS, "stamp_supplied", "created_at"
    )


def session_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session id conflicts that fail a strict append of the inbox files as one batch."""
    store, pending_sessions = _prepare_store_and_pending_records(
        spark, data_dir, "sessions"
    )
    try:
        with store.load() as load:
            load.append_sessions_strictly(pending_sessions, FILE_ORDER)
    except KeyConflictError as exc:
        return exc.conflicts
    return create_empty_df(spark, KEY_CONFLICTS_SCHEMA)


def _drain_inbox(spark: SparkSession, data_dir: str, strict: bool) -> DataFrame:
    """Write `inbox_files` to an inbox directory and ingest it into a store seeded with sessions."""
    base_dir = new_scratch_path(spark, "ingest")
    inbox_path, archive_path, store_path = (
        f"{base_dir}/{name}" for name in ("inbox", "archive", "store")
    )
    files = read_table(spark, data_dir, "inbox_files")
    seed_store = partial(set_up_store, spark, store_path, data_dir, ["sessions"])
    run_concurrently(spark, [seed_store, partial(write_files, files, inbox_path)])
    return ingest_inbox(
        spark, inbox_path, archive_path, store_path, strict=strict, arrivals=files
    )


def inbox_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load, skipping existing sessions, and report each file's status."""
    report = _drain_inbox(spark, data_dir, strict=False)
    return report.drop("arrived_at", "reason")


def inbox_strict_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict load, failing any file with an existing session, and report per-file status."""
    return _drain_inbox(spark, data_dir, strict=True).selectExpr(
        "file_name",
        "status",
        "sessions_inserted AS sessions_added",
        "hits_offered AS hits_added",
    )


def load_ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports, then inbox files, into one store and compute conversion rates by medium."""
    store = Store(spark, new_scratch_path(spark, "store")).create()
    with scratch_scope():
        load_exports(store, open_exports(spark, data_dir))
        load_envelopes(store, read_table(spark, data_dir, "inbox_files"))
    traffic = StoredTraffic(spark, store.location, read_terms(spark, data_dir))
    return compute_conversion_rates(traffic.labelled, "utm_medium")
