"""Data quality checks for the session export."""

from pyspark.sql import DataFrame, SparkSession

from clickyield.operators import cleaning
from clickyield.schemas import SESSION_FIELDS
from clickyield.traffic import open_traffic


def duplicate_session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate and null session IDs in the export."""
    return cleaning.count_duplicates(
        open_traffic(spark, data_dir).sessions, "session_id"
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export by session ID, keeping the first row. Null IDs count as one key."""
    traffic = open_traffic(spark, data_dir)
    return cleaning.deduplicate_by_key(
        traffic.sessions, ["session_id"], traffic.row_order
    )


def session_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session fields that contain nulls and the percentage of visits affected."""
    return cleaning.null_profile(
        open_traffic(spark, data_dir).visits.select(*SESSION_FIELDS)
    )


def orphan_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits that reference a session missing from the export."""
    traffic = open_traffic(spark, data_dir)
    return cleaning.find_orphan_hits(traffic.hits, traffic.sessions)
