"""Approximate queries for quickly exploring very large tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.functions.pages import page_type
from clickyield.operators import sketches
from clickyield.operators.labelling import with_conversion_label
from clickyield.operators.sampling import estimate_conversion_rates
from clickyield.scratch import materialize
from clickyield.traffic import open_traffic

HIT_COUNT_PERCENTILES = (25, 50, 75, 90, 99)


def approx_distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and approximate distinct session count for each event action."""
    hits = open_traffic(spark, data_dir).hits
    estimates = sketches.approx_distinct_by(hits, "event_action", "session_id")
    return estimates.toDF("event_action", "hit_count", "approx_sessions")


def approx_frequent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page paths that account for at least 0.1% of hits, with approximate counts."""
    pages = sketches.approx_frequent_values(
        open_traffic(spark, data_dir).hits, "hit_page_path"
    )
    return pages.select(
        "hit_page_path",
        page_type(F.col("hit_page_path")).alias("page_type"),
        F.col("approx_rows").alias("approx_hits"),
    )


def approx_hit_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of hits per visit by outcome; unlike a mean, they are robust to bots."""
    activity = open_traffic(spark, data_dir).activity_by_id
    percentiles = sketches.approx_percentiles(
        activity, "converted", "total_events", HIT_COUNT_PERCENTILES
    )
    return percentiles.toDF("converted", "pct", "visits", "approx_hits")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of visit duration as a predictor of conversion."""
    activity = open_traffic(spark, data_dir).activity_by_id
    auc_df = sketches.compute_binned_roc_auc(
        activity.withColumnRenamed("last_hit_time", "score")
    )
    return auc_df.withColumnRenamed("auc", "approx_auc")


def sampled_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each medium's conversion rate from a 10% random sample of its visits."""
    traffic = open_traffic(spark, data_dir)
    visits = materialize(traffic.visits.select("session_id", "utm_medium"))
    add_label = partial(with_conversion_label, hits=traffic.hits, terms=traffic.terms)
    return estimate_conversion_rates(visits, "utm_medium", label=add_label)
