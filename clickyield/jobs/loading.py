"""Jobs that set up the store and load Parquet tables, CSV exports and JSON files into it."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickyield.jobs.reporting import publish_reports
from clickyield.scratch import materialize, scratch_scope
from clickyield.session import run_concurrently
from clickyield.sources.csv_exports import open_exports
from clickyield.sources.csv_files import CsvExports
from clickyield.sources.envelopes import REJECTED, SUFFIX
from clickyield.sources.folders import list_files, move_files, read_files
from clickyield.sources.tables import read_table_with_positions
from clickyield.store.bulk_load import EXPORT_LOG, REJECTED_RECORDS, load_exports
from clickyield.store.inbox_load import (
    CONFLICT,
    INBOX_LOG,
    LOADED,
    REJECTED_FILES,
    has_status,
    load_envelopes,
)
from clickyield.store.table_set import Table
from clickyield.store.traffic_store import HITS, SESSIONS, Layout, Load, Store
from clickyield.traffic import TableTraffic


def set_up_store(
    spark: SparkSession,
    location: str,
    source: str | None = None,
    tables: Collection[str] = ("sessions", "hits"),
    layout: Layout = Layout(),
) -> Store:
    """Create the store if needed, and populate its `tables` from a Parquet `source`, if given.

    Loads the first row per session id and every hit, with hit ids starting at 1. Tables that have
    already been written are skipped, so setup is idempotent. `layout` applies only to a new
    store.
    """

    def populate_table(load: Load, table: Table) -> None:
        if table is SESSIONS:
            traffic = TableTraffic(spark, source)
            load.append_sessions(traffic.visits, drawn_from=traffic.sessions)
        else:
            hits_df = read_table_with_positions(spark, source, "web_hits")
            load.append_hits(hits_df, ["file_path"], is_scan=True)

    store = Store(spark, location).create(layout)
    snapshot = store.tables.snapshot()
    unwritten = [
        t for t in (SESSIONS, HITS) if t.name in tables and not snapshot.was_written(t)
    ]
    if source and unwritten:
        with scratch_scope(), store.load() as load:
            run_concurrently(
                spark, [partial(populate_table, load, table) for table in unwritten]
            )
    return store


def bulk_load(
    spark: SparkSession, exports: str | CsvExports, location: str
) -> DataFrame:
    """Load CSV `exports` into the store at `location` and return the per-file load log.

    `exports` gives the session and hit file locations, or is a folder containing either the CSV
    files or an `export_files` table. Each table's size and sample rows are published under
    `<location>/reports`.
    """
    store = Store(spark, location)
    load_log_df = load_exports(store, open_exports(spark, exports))
    publish_reports(spark, f"{location}/reports", {"tables": store.overview})
    return load_log_df


def compact_store(spark: SparkSession, location: str) -> Store:
    """Compact the small files produced by repeated loads. Must not run concurrently with a load."""
    store = Store(spark, location)
    if not store.exists():
        raise FileNotFoundError(f"no store at {location}")
    store.compact(logs=[EXPORT_LOG, REJECTED_RECORDS, INBOX_LOG, REJECTED_FILES])
    return store


def ingest_inbox(
    spark: SparkSession,
    inbox: str,
    archive: str,
    location: str,
    *,
    strict: bool = False,
    quarantine: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Load the `.json` files in `inbox` into the store at `location` and return a per-file report.

    Loaded files move to `archive`, failed ones to `quarantine` (by default `<archive>-quarantine`),
    and other files are left in place. Files move only after the load is committed. If the job stops
    between the commit and the move, the next run finds them in the store's log and only moves them.

    By default the inbox is listed and files are processed in modification time order. For an inbox
    too large to list, pass the delivery log as `arrivals`, a DataFrame of (file_name, arrived_at).
    Files that no longer exist are skipped. See `load_envelopes` for `strict`.
    """
    listing_df = list_files(spark, inbox) if arrivals is None else arrivals
    files_df = read_files(listing_df, inbox, SUFFIX)
    report_df = materialize(load_envelopes(Store(spark, location), files_df, strict))
    quarantine = quarantine or f"{archive.rstrip('/')}-quarantine"
    destinations = {
        archive: has_status(LOADED),
        quarantine: has_status(REJECTED, CONFLICT),
    }
    move_files(report_df, inbox, destinations)
    return report_df
