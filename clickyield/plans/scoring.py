"""Batch scoring with a saved compact model. Each query trains and saves the model first."""

from pyspark.sql import DataFrame, SparkSession

from clickyield.jobs.scoring import score_arriving_sessions, score_requests
from clickyield.jobs.training import train_compact
from clickyield.scratch import new_scratch_path, scratch_scope
from clickyield.sources.tables import read_table, table_location
from clickyield.traffic import open_traffic


def train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Train and save a compact model and return its path. Intermediate data is deleted."""
    model_path = new_scratch_path(spark, "model")
    with scratch_scope():
        train_compact(spark, data_dir, model_path)
    return model_path


def request_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction or a validation error for each logged request."""
    requests_path = table_location(data_dir, "score_requests")
    output_path = new_scratch_path(spark, "scores")
    return score_requests(
        spark, train_and_save_model(spark, data_dir), requests_path, output_path
    )


def score_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each previously unseen session in the inbox files."""
    return score_arriving_sessions(
        train_and_save_model(spark, data_dir),
        read_table(spark, data_dir, "inbox_files"),
        open_traffic(spark, data_dir).sessions,
        new_scratch_path(spark, "scores"),
    )
