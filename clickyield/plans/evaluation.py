"""Evaluate simple visit metrics as conversion predictors, giving baselines a model must beat."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.operators import metrics
from clickyield.traffic import open_traffic

SIMPLE_PREDICTORS = ("visit_number", "total_events", "last_hit_time")

# Hit count at which the activity baseline predicts a conversion probability of 0.5.
BASELINE_THRESHOLD_HITS = 10


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each of visit number, hit count and visit duration."""
    return metrics.compute_roc_auc_per_column(
        open_traffic(spark, data_dir).activity, SIMPLE_PREDICTORS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves of visit duration, for threshold tuning."""
    activity = open_traffic(spark, data_dir).activity_by_id
    return metrics.compute_threshold_curve(
        activity.withColumnRenamed("last_hit_time", "score")
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the activity baseline, which scores by hit count."""
    hit_count = F.col("total_events")
    activity = open_traffic(spark, data_dir).activity_by_id
    return metrics.build_classification_report(
        activity.withColumn("score", hit_count / (hit_count + BASELINE_THRESHOLD_HITS))
    )
