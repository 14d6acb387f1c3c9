"""Visit-level conversion labels, activity metrics, segment flags and time features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.functions import dates
from clickyield.functions.numbers import log_count
from clickyield.functions.segments import device_code, segment_flags
from clickyield.operators import labelling
from clickyield.operators.frames import alias_columns
from clickyield.schemas import SESSION_FIELDS
from clickyield.traffic import open_traffic


def label_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each visit as converted if any of its hits is a target action."""
    return open_traffic(spark, data_dir).labelled.select(*SESSION_FIELDS, "converted")


def converting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session IDs that have a target hit, even if the session record is missing."""
    traffic = open_traffic(spark, data_dir)
    return labelling.get_converting_session_ids(traffic.hits, traffic.terms)


def visit_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total hits and target hits for each visit."""
    activity = open_traffic(spark, data_dir).activity_by_id
    return activity.select("session_id", "total_events", "target_events", "has_hits")


def hits_before_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each visit's hits before its first target action, avoiding label leakage."""
    traffic = open_traffic(spark, data_dir)
    return labelling.with_prior_activity(traffic.visit_ids, traffic.hits, traffic.terms)


def product_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits that viewed a car page."""
    traffic = open_traffic(spark, data_dir)
    viewers = labelling.filter_product_viewers(traffic.visits, traffic.hits)
    return viewers.select(
        "session_id", "client_id", "visit_date", "utm_source", "utm_campaign"
    )


def visit_segment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each visit's traffic type, social, region, device, UTM tag and first-visit flags."""
    traffic = open_traffic(spark, data_dir)
    return traffic.visits.select(
        "session_id",
        *alias_columns(segment_flags(traffic.terms)),
        device_code(F.col("device_category")).alias("device_code"),
    )


def visit_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each visit's month, weekday, hour (noon if unknown) and log-scaled visit number."""
    date = F.col("visit_date")
    return open_traffic(spark, data_dir).visits.select(
        "session_id",
        dates.month_period(date).alias("visit_period"),
        F.month(date).alias("visit_month"),
        dates.day_of_week(date).alias("visit_dayofweek"),
        dates.is_weekend(date).alias("is_weekend"),
        dates.parse_hour_or_default(F.col("visit_time")).alias("visit_hour"),
        log_count(F.col("visit_number")).alias("visit_number_log"),
    )
