"""Incremental load of JSON envelopes into the store, processing each file exactly once."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from clickyield.operators.joins import exclude_stored_rows, lookup_join
from clickyield.operators.key_conflicts import find_conflicting_files
from clickyield.schemas import build_schema
from clickyield.scratch import materialize, scratch_scope
from clickyield.session import run_concurrently
from clickyield.sources.envelopes import (
    FILE_ORDER,
    IGNORED,
    RECORD_ORDER,
    REJECTED,
    SOUND,
    check_files,
    unpack,
)
from clickyield.store.table_set import Draft, Snapshot, Table
from clickyield.store.traffic_store import SESSIONS, Load, Store

LOADED, CONFLICT = "loaded", "conflict"
CONFLICT_REASON = "duplicate_session_id"

INBOX_LOG = Table(
    "inbox_log",
    build_schema(
        file_id=StringType(),
        file_name=StringType(),
        arrived_at=TimestampType(),
        status=StringType(),
        reason=StringType(),
        sessions_offered=LongType(),
        hits_offered=LongType(),
        sessions_inserted=LongType(),
    ),
    key=("file_id",),
)
REJECTED_FILES = Table(
    "rejected_files",
    build_schema(file_name=StringType(), reason=StringType(), body=StringType()),
)


def has_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses)


def filter_unlogged_files(
    checked_files: DataFrame,
    snapshot: Snapshot,
    log: Table,
    log_filter: Column | str = "true",
) -> DataFrame:
    """Return the files that are not ignored and have no entry in `log` matching `log_filter`."""
    files = checked_files.filter(~has_status(IGNORED))
    if not snapshot.was_written(log):
        return files
    return exclude_stored_rows(files, snapshot.read(log).filter(log_filter), "file_id")


def quarantine(draft: Draft, checked_files: DataFrame) -> DataFrame:
    """Store the name, reason and raw body of each rejected file, and return those rows."""
    return draft.append(REJECTED_FILES, checked_files.filter(has_status(REJECTED)))


def load_envelopes(store: Store, files: DataFrame, strict: bool = False) -> DataFrame:
    """Load distinct (file_name, arrived_at, body) rows and return each file's outcome.

    Files are processed in arrival order. Rejected files are quarantined without failing the load.
    All hits from a loaded file are appended. A session with a duplicate id is skipped, except in
    `strict` mode, where its entire file is marked as a `conflict` and none of its rows are stored.

    The rows and their `INBOX_LOG` entries are committed atomically. A file already logged with the
    same name and content is not reloaded and is reported with its previous outcome. Only files
    with a conflict can be retried, and only in a non-strict load.
    """
    checked_files = materialize(check_files(files), store.spark)
    pending_files = checked_files.filter(~has_status(IGNORED))
    snapshot = store.create().tables.snapshot()
    if snapshot.was_written(INBOX_LOG):
        is_final = F.lit(True) if strict else ~has_status(CONFLICT)
        unlogged_ids = filter_unlogged_files(
            checked_files, snapshot, INBOX_LOG, is_final
        ).select("file_id")
        pending_files = lookup_join(pending_files, unlogged_ids, "file_id", "left_semi")
    if not pending_files.isEmpty():
        with scratch_scope(), store.load() as load:
            _store_files(
                load,
                _mark_conflicts(load, pending_files) if strict else pending_files,
                strict,
            )
    logged_files = store.tables.read(INBOX_LOG).join(
        checked_files.select("file_id"), "file_id", "left_semi"
    )
    ignored_files = checked_files.filter(has_status(IGNORED)).select(
        "file_name", "arrived_at", "status"
    )
    return (
        logged_files.unionByName(ignored_files, allowMissingColumns=True)
        .drop("file_id")
        .fillna(0)
    )


def _mark_conflicts(load: Load, files: DataFrame) -> DataFrame:
    conflicts = find_conflicting_files(
        unpack(files, "sessions"), load.draft.read(SESSIONS), FILE_ORDER
    )
    flagged_files = lookup_join(
        files, conflicts.withColumn("fails", F.lit(True)), "file_id", "left"
    )
    return flagged_files.withColumns(
        {
            "status": F.when(F.col("fails"), CONFLICT).otherwise(F.col("status")),
            "reason": F.when(F.col("fails"), CONFLICT_REASON).otherwise(
                F.col("reason")
            ),
        }
    )


def _store_files(load: Load, files: DataFrame, ids_are_new: bool) -> None:
    valid_files = files.filter(has_status(SOUND))
    insert = partial(load.insert_sessions, order=RECORD_ORDER)
    add_sessions = load.append_sessions if ids_are_new else insert
    inserted, *_ = run_concurrently(
        files.sparkSession,
        [
            lambda: add_sessions(unpack(valid_files, "sessions")),
            lambda: load.append_hits(unpack(valid_files, "hits"), FILE_ORDER),
            lambda: quarantine(load.draft, files),
        ],
    )
    inserted_counts = inserted.groupBy("file_id").agg(
        F.count("*").alias("sessions_inserted")
    )
    outcome_columns = {
        "status": F.when(has_status(SOUND), LOADED).otherwise(F.col("status")),
        "sessions_offered": F.when(has_status(SOUND), F.col("session_count")),
        "hits_offered": F.when(has_status(SOUND), F.col("hit_count")),
    }
    log_entries = (
        files.withColumns(outcome_columns)
        .join(inserted_counts, "file_id", "left")
        .fillna(0)
    )
    load.draft.upsert(INBOX_LOG, log_entries)
