"""Training data preparation: sampling, splits, class weights, encoding and feature matrices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickyield.jobs.training import SAMPLE_SIZE
from clickyield.models.classifiers import TARGET
from clickyield.models.codes import CategoryEncoder, build_code_table
from clickyield.models.features import (
    COMPACT_FEATURES,
    FULL_FEATURES,
    build_feature_columns,
    with_time_features,
)
from clickyield.models.training import (
    to_training_examples,
    balanced_class_weight,
    class_size_column,
    count_by_class,
)
from clickyield.operators.sampling import sample_exact, with_holdout
from clickyield.scratch import materialize
from clickyield.terms import BusinessTerms
from clickyield.traffic import open_traffic


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        to_training_examples(open_traffic(spark, data_dir).labelled_by_id)
    )


def _build_feature_matrix(
    labelled: DataFrame, feature_names: Sequence[str], terms: BusinessTerms
) -> DataFrame:
    examples = materialize(to_training_examples(labelled))
    encoded = CategoryEncoder.fit(examples).encode(with_time_features(examples))
    return encoded.select(
        "session_id", TARGET, *build_feature_columns(feature_names, terms)
    )


def sample_visits_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200,000 visits, capped at half of all visits."""
    traffic = open_traffic(spark, data_dir)
    output_cols = (
        "session_id",
        *traffic.row_order,
        "visit_date",
        "utm_medium",
        "device_category",
    )
    visits = materialize(traffic.visits.select(*output_cols))
    return sample_exact(visits, min(SAMPLE_SIZE, visits.count() // 2))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each visit to the training or test set, holding out 20% of each class."""
    return with_holdout(_load_examples(spark, data_dir), TARGET)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each visit so that the converted and non-converted classes have equal total weight."""
    examples = _load_examples(spark, data_dir)
    class_counts = count_by_class(examples)
    examples_with_counts = examples.withColumn(
        "class_visits", class_size_column(class_counts)
    )
    return examples_with_counts.withColumn(
        "weight", balanced_class_weight(class_counts)
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table that encodes the five categorical features as integers."""
    return build_code_table(open_traffic(spark, data_dir).visits)


def features_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the twelve features available at the start of a visit."""
    traffic = open_traffic(spark, data_dir)
    return _build_feature_matrix(traffic.labelled, COMPACT_FEATURES, traffic.terms)


def features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and all twenty features, including the visit's hit count."""
    traffic = open_traffic(spark, data_dir)
    return _build_feature_matrix(traffic.activity, FULL_FEATURES, traffic.terms)
