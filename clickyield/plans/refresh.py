"""Incremental updates of stored results from inbox files."""

from pyspark.sql import DataFrame, SparkSession

from clickyield.scratch import new_scratch_path
from clickyield.sources.tables import read_table
from clickyield.store.outcomes import DailyConversion, VisitOutcomes
from clickyield.traffic import open_traffic


def late_hit_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel visits with late-arriving hits and return their old and new hit counts and labels."""
    traffic = open_traffic(spark, data_dir)
    outcomes = VisitOutcomes(spark, new_scratch_path(spark, "outcomes"), traffic.terms)
    outcomes.build(traffic.visit_ids, traffic.hits)
    return outcomes.add_late_hits(read_table(spark, data_dir, "inbox_files"))


def daily_conversion_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the daily conversion table and return it with each day's change type."""
    traffic = open_traffic(spark, data_dir)
    daily = DailyConversion(spark, new_scratch_path(spark, "daily"), traffic.terms)
    daily.build(traffic.visits, traffic.hits)
    return daily.add_envelopes(read_table(spark, data_dir, "inbox_files"))
