"""Probability calibration for a saved model, whose scores are inflated by class balancing."""

from dataclasses import replace

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.models.bundle import BundleError, load_bundle, save_bundle
from clickyield.models.classifiers import TARGET
from clickyield.models.features import COMPACT_FEATURES
from clickyield.models.training import (
    to_training_examples,
    count_by_class,
    validate_class_sizes,
)
from clickyield.scratch import materialize
from clickyield.traffic import Source, open_traffic


def fit_calibration(scored_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic (non-decreasing, least-squares) regression of `target` on `probability`.

    Rows are aggregated first, so the fit uses one weighted row per distinct score. Predictions are
    linearly interpolated between observed scores, and constant outside their range.
    """
    validate_class_sizes(count_by_class(scored_df), at_least=1)
    rates_df = scored_df.groupBy("probability").agg(
        F.avg(TARGET).alias("rate"), F.count("*").cast("double").alias("visits")
    )
    regression = IsotonicRegression(
        featuresCol="probability",
        labelCol="rate",
        weightCol="visits",
        predictionCol="calibrated_probability",
    )
    return regression.fit(materialize(rates_df))


def calibrate(spark: SparkSession, source: Source, model_path: str) -> DataFrame:
    """Calibrate the model at `model_path` on all visits outside its training set, and save it.

    Subsequent predictions include `calibrated_probability`. Returns every visit with its `target`,
    `is_train`, `probability` and the `calibrated_probability` from the reloaded calibration model.
    """
    bundle = replace(load_bundle(spark, model_path), calibration=None)
    if bundle.training_ids is None:
        raise BundleError(
            f"the model at {model_path} does not list its training visits; train it again"
        )
    traffic = open_traffic(spark, source, bundle.terms)
    needs_hits = not set(bundle.features) <= set(COMPACT_FEATURES)
    examples_df = to_training_examples(
        traffic.activity if needs_hits else traffic.labelled
    )
    training_ids_df = bundle.training_ids.withColumn("is_train", F.lit(True))
    visits_df = examples_df.join(training_ids_df, "session_id", "left").fillna(
        {"is_train": False}
    )
    scored_df = materialize(
        bundle.score_visits(visits_df).select(
            "session_id", TARGET, "is_train", "probability"
        )
    )
    calibration = fit_calibration(scored_df.filter("NOT is_train"))
    save_bundle(spark, replace(bundle, calibration=calibration), model_path)
    return load_bundle(spark, model_path).calibration.transform(scored_df)
