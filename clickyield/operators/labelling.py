"""Derive visit labels and activity metrics from hits. A visit converts if it has any target hit.

Hits are aggregated to one row per session before being joined to visits. Partial aggregation does
most of that before the shuffle, so a bot session shuffles only one row per input partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.functions.numbers import finite_or_null
from clickyield.functions.pages import is_product_page
from clickyield.functions.segments import is_target_hit
from clickyield.operators.joins import lookup_join
from clickyield.terms import BusinessTerms


def get_converting_session_ids(hits: DataFrame, terms: BusinessTerms) -> DataFrame:
    """Return distinct session ids with a target hit, including those with no matching visit."""
    return hits.filter(is_target_hit(terms)).select("session_id").dropna().distinct()


def with_conversion_label(
    visits: DataFrame, hits: DataFrame, terms: BusinessTerms
) -> DataFrame:
    """Add `converted`. This is the cheapest way to label, as the scan is filtered to target hits."""
    labels = get_converting_session_ids(hits, terms).withColumn(
        "converted", F.lit(True)
    )
    return visits.join(labels, "session_id", "left").fillna({"converted": False})


def aggregate_session_activity(hits: DataFrame, terms: BusinessTerms) -> DataFrame:
    """Aggregate hits into one row of metrics per session. The optimizer prunes unused metrics."""
    return (
        hits.filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(
            F.count("*").alias("total_events"),
            F.count_if(is_target_hit(terms)).alias("target_events"),
            F.bool_or(is_product_page(F.col("hit_page_path"))).alias("viewed_product"),
            F.max(finite_or_null(F.col("hit_time"))).alias("last_hit_time"),
            F.max("hit_date").alias("last_hit_date"),
        )
        .withColumn("converted", F.col("target_events") > 0)
    )


def with_activity(
    visits: DataFrame, hits: DataFrame, terms: BusinessTerms
) -> DataFrame:
    """Add the `aggregate_session_activity` metrics and `has_hits`. Counts default to zero."""
    defaults = {
        "total_events": 0,
        "target_events": 0,
        "viewed_product": False,
        "converted": False,
    }
    return (
        visits.join(aggregate_session_activity(hits, terms), "session_id", "left")
        .fillna(defaults)
        .withColumn("has_hits", F.col("total_events") > 0)
    )


def filter_product_viewers(visits: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the visits with at least one hit on a car page."""
    viewers = (
        hits.filter(is_product_page(F.col("hit_page_path")))
        .select("session_id")
        .distinct()
    )
    return visits.join(viewers, "session_id")


def with_prior_activity(
    visits: DataFrame, hits: DataFrame, terms: BusinessTerms
) -> DataFrame:
    """Add `first_target_number` and counts of earlier hits: `prior_hits` and `prior_product_hits`.

    Unlike `total_events`, these counts exclude the conversion and all later hits. Hits without a
    hit number cannot be ordered and are ignored.
    """
    numbered_hits = hits.dropna(subset=["session_id", "hit_number"])
    first_targets = (
        numbered_hits.filter(is_target_hit(terms))
        .groupBy("session_id")
        .agg(F.min("hit_number").alias("first_target_number"))
    )
    flagged_hits = numbered_hits.select(
        "session_id",
        "hit_number",
        is_product_page(F.col("hit_page_path")).alias("on_product"),
    )
    first_target = F.col("first_target_number")
    is_prior = first_target.isNull() | (F.col("hit_number") < first_target)
    prior_activity = (
        lookup_join(flagged_hits, first_targets, "session_id", "left")
        .groupBy("session_id")
        .agg(
            F.min(first_target).alias("first_target_number"),
            F.count_if(is_prior).alias("prior_hits"),
            F.count_if(is_prior & F.col("on_product")).alias("prior_product_hits"),
        )
    )
    return visits.join(prior_activity, "session_id", "left").fillna(
        0, ["prior_hits", "prior_product_hits"]
    )
