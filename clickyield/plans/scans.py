"""Pre-load inspection and validation of CSV exports and JSON inbox files."""

from pyspark.sql import DataFrame, SparkSession

from clickyield.schemas import ANALYSIS_HIT_FIELDS, HIT_FIELDS, SESSION_FIELDS
from clickyield.scratch import new_scratch_path
from clickyield.sources import csv_exports
from clickyield.sources.envelopes import check_files, open_inbox, unpack
from clickyield.store.inbox_load import quarantine
from clickyield.store.table_set import TableSet


def csv_sessions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the session exports into typed rows, flagging records with invalid values."""
    records = csv_exports.read_records(
        csv_exports.open_exports(spark, data_dir), "sessions"
    )
    malformed = csv_exports.has_invalid_value().alias("malformed")
    return records.select("file_name", "record_no", *SESSION_FIELDS, malformed)


def csv_hits_scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hit exports, selecting only the five columns used in the analysis."""
    files = csv_exports.open_exports(spark, data_dir)
    records = csv_exports.read_records(files, "hits", ANALYSIS_HIT_FIELDS)
    return records.select("file_name", *ANALYSIS_HIT_FIELDS)


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each export column from all of its values."""
    return csv_exports.infer_column_types(csv_exports.open_exports(spark, data_dir))


def csv_value_validation(
    spark: SparkSession, data_dir: str, strict_dates: bool = False
) -> DataFrame:
    """List the export values that a typed load would reject, with their file, record and column."""
    return csv_exports.list_validation_errors(
        csv_exports.open_exports(spark, data_dir), strict_dates
    )


def envelope_sessions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions from valid inbox files, with their file name and record number."""
    sessions = unpack(check_files(open_inbox(spark, data_dir)), "sessions")
    return sessions.select("file_name", "record_no", *SESSION_FIELDS, "created_at")


def envelope_hits_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits from valid inbox files, with their file name and record number."""
    hits = unpack(check_files(open_inbox(spark, data_dir)), "hits")
    return hits.select("file_name", "record_no", *HIT_FIELDS, "created_at")


def inbox_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid inbox files with rejection reasons, saving their bodies to a rejects table."""
    checked_files = check_files(open_inbox(spark, data_dir))
    with TableSet(spark, new_scratch_path(spark, "quarantine")).change() as transaction:
        rejected_files = quarantine(transaction, checked_files)
    return rejected_files.select("file_name", "reason")
