"""Test that training cost scales with the number of rows used."""

import pytest
from pyspark.ml import Estimator
from clickyield.models.classifiers import GradientBoosting, RandomForest
from clickyield.models.features import (
    COMPACT_FEATURES,
    FULL_FEATURES,
    FEATURES_COLUMN,
    build_feature_columns,
    assemble_feature_vector,
    with_time_features,
)
from clickyield.models.training import (
    to_training_examples,
    fit_models,
    get_training_partition_count,
)
from clickyield.models.validation import cross_validate
from clickyield.scratch import materialize
from clickyield.terms import BusinessTerms
from clickyield.traffic import open_traffic


@pytest.fixture
def mixed_examples(spark):
    """Return synthetic visits with alternating devices. Only visits with a keyword convert."""
    return spark.range(60, numPartitions=1).selectExpr(
        "string(id) AS session_id",
        "int(id % 5 = 0) AS target",
        "DATE '2024-03-04' AS visit_date",
        "concat(id % 24, ':00:00') AS visit_time",
        "id % 5 + 2 AS visit_number",
        "'spring' AS utm_campaign",
        "if(id % 5 = 0, 'lease', NULL) AS utm_keyword",
        "if(id % 2 = 0, 'mobile', 'desktop') AS device_category",
        "'cpc' AS utm_medium",
        "'ads' AS utm_source",
        "'Norway' AS geo_country",
        "'Oslo' AS geo_city",
    )


def test_partition_count_scales_linearly_with_row_count():
    assert [get_training_partition_count(10**power) for power in (2, 5, 7, 9)] == [
        1,
        8,
        100,
        10_000,
    ]


def test_gradient_boosting_is_not_fitted_concurrently_on_large_input(
    spark, generated_tables, monkeypatch
):
    events, original_fit = [], Estimator.fit

    def recording_fit(estimator, features_df):
        events.append(("start", type(estimator).__name__))
        fitted_model = original_fit(estimator, features_df)
        events.append(("end", type(estimator).__name__))
        return fitted_model

    monkeypatch.setattr(Estimator, "fit", recording_fit)
    monkeypatch.setattr("clickyield.models.training.ROWS_PER_TASK", 2_000)
    traffic = open_traffic(spark, generated_tables)
    train_df = materialize(to_training_examples(traffic.activity))
    classifiers = [RandomForest(depth=2, trees=2), GradientBoosting(depth=2, trees=2)]
    models = fit_models(train_df, classifiers, FULL_FEATURES, traffic.terms)
    assert [model.name for model in models] == ["random_forest", "gradient_boosting"]
    assert events == [
        (event, estimator)
        for estimator in ("GBTClassifier", "RandomForestClassifier")
        for event in ("start", "end")
    ]


def test_random_forest_scoring_groups_similar_visits_without_changing_scores(
    mixed_examples,
):
    terms = BusinessTerms()
    visits_df = materialize(mixed_examples)
    [model] = fit_models(
        visits_df, [RandomForest(depth=3, trees=5)], COMPACT_FEATURES, terms
    )
    scored_rows = model.score_visits(visits_df).collect()
    assert [row.device_category for row in scored_rows] == ["desktop"] * 30 + [
        "mobile"
    ] * 30
    feature_vector = assemble_feature_vector(
        build_feature_columns(COMPACT_FEATURES, terms)
    )
    features_df = model.codes.encode(with_time_features(visits_df)).withColumn(
        FEATURES_COLUMN, feature_vector
    )
    unsorted_rows = model.classifier.transform(features_df).collect()
    expected = {row.session_id: row.probability[1] for row in unsorted_rows}
    assert len(set(expected.values())) > 1
    assert {row.session_id: row.probability for row in scored_rows} == expected


def test_cross_validation_materializes_only_required_text_columns(
    spark, mixed_examples, written
):
    stump = RandomForest(depth=1, trees=1)
    trials_df = cross_validate(
        mixed_examples, [stump], ("has_keyword",), BusinessTerms(), folds=2
    )
    assert [(row.test_rows, row.test_auc) for row in trials_df.collect()] == [
        (30, 1.0)
    ] * 2
    stored_columns = {
        name for location in written for name in spark.read.parquet(location).columns
    }
    assert stored_columns & {"utm_campaign", "utm_keyword"} == {"utm_keyword"}
