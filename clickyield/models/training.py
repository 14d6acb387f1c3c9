"""Train and evaluate conversion models on labelled visits."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.models.classifiers import (
    TARGET,
    WEIGHT,
    Classifier,
    GradientBoosting,
    Logistic,
)
from clickyield.models.codes import CategoryEncoder
from clickyield.models.features import (
    FEATURES_COLUMN,
    build_feature_columns,
    assemble_feature_vector,
    with_time_features,
)
from clickyield.models.model import ConversionModel
from clickyield.operators.metrics import compute_roc_auc
from clickyield.operators.sampling import SEED, with_holdout
from clickyield.schemas import CATEGORY_FIELDS
from clickyield.scratch import enable_checkpoints, materialize
from clickyield.session import run_concurrently
from clickyield.terms import BusinessTerms

# Minimum visits for a class to appear in both the training and test sets.
MIN_CLASS_VISITS = 3

ROWS_PER_TASK = 100_000
_MIN_ROWS_PER_TASK = 2_000
_BASE_TASK_COUNT = 8

_MODEL_INPUTS = (
    "visit_date",
    "visit_time",
    "visit_number",
    "utm_campaign",
    "utm_keyword",
    "total_events",
    *CATEGORY_FIELDS,
)


class TooFewVisitsError(ValueError):
    """Raised when either class has too few visits to train on."""


def to_training_examples(labelled: DataFrame) -> DataFrame:
    """Select the session ID, a 0/1 `target` and the feature input columns from labelled visits."""
    input_cols = [name for name in _MODEL_INPUTS if name in labelled.columns]
    return labelled.select(
        "session_id", F.col("converted").cast("int").alias(TARGET), *input_cols
    )


def count_by_class(examples: DataFrame) -> dict[int, int]:
    """Count the visits in each class present in `examples`."""
    return dict(examples.groupBy(TARGET).count().collect())


def validate_class_sizes(class_sizes: Mapping[int, int], at_least: int) -> None:
    if min(class_sizes.get(0, 0), class_sizes.get(1, 0)) < at_least:
        raise TooFewVisitsError(
            f"each class needs {at_least} visits, but {class_sizes.get(1, 0)} convert "
            f"and {class_sizes.get(0, 0)} do not"
        )


def class_size_column(class_sizes: Mapping[int, int]) -> Column:
    """Return a column with the size of each row's class."""
    return (
        F.when(F.col(TARGET) == 1, class_sizes.get(1))
        .otherwise(class_sizes.get(0))
        .cast("bigint")
    )


def balanced_class_weight(class_sizes: Mapping[int, int]) -> Column:
    """Return sample weights that sum to the row count and give each class equal total weight."""
    return sum(class_sizes.values()) / (
        len(class_sizes) * class_size_column(class_sizes)
    )


@dataclass(frozen=True)
class Split:
    """A materialized train/test split, flagged by `is_test`, with the class sizes of each set."""

    rows: DataFrame
    train_sizes: dict[int, int]
    test_sizes: dict[int, int]

    @classmethod
    def of(cls, examples: DataFrame, seed: int = SEED) -> Split:
        """Create a stratified 80/20 split of materialized examples and validate class sizes."""
        split_df = materialize(with_holdout(examples, TARGET, seed=seed))
        split_sizes = {False: {}, True: {}}
        for is_test, target, count in (
            split_df.groupBy("is_test", TARGET).count().collect()
        ):
            split_sizes[is_test][target] = count
        class_sizes = {
            target: sum(sizes.get(target, 0) for sizes in split_sizes.values())
            for target in (0, 1)
        }
        validate_class_sizes(class_sizes, MIN_CLASS_VISITS)
        return cls(split_df, split_sizes[False], split_sizes[True])

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("NOT is_test")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("is_test")

    @property
    def train_rows(self) -> int:
        return sum(self.train_sizes.values())

    @property
    def test_rows(self) -> int:
        return sum(self.test_sizes.values())


def get_training_partition_count(num_rows: int) -> int:
    """Return the number of training partitions, independent of cluster size.

    Uses one partition per `ROWS_PER_TASK` rows, while keeping some parallelism for small tables.
    """
    return max(
        math.ceil(num_rows / ROWS_PER_TASK),
        min(num_rows // _MIN_ROWS_PER_TASK + 1, _BASE_TASK_COUNT),
    )


def _prepare_solver_input(
    features_df: DataFrame, num_rows: int, *key_cols: str
) -> DataFrame:
    """Repartition and sort by a unique key so that seeded fits are reproducible, then checkpoint.

    Checkpointing truncates the lineage, so hundreds of solver iterations neither carry it nor
    recompute it after an executor is lost.
    """
    enable_checkpoints(features_df.sparkSession)
    sorted_df = features_df.repartition(
        get_training_partition_count(num_rows), *key_cols
    ).sortWithinPartitions(*key_cols)
    return sorted_df.select(FEATURES_COLUMN, TARGET, WEIGHT).checkpoint()


def fit_models(
    train: DataFrame,
    classifiers: Sequence[Classifier],
    features: tuple[str, ...],
    terms: BusinessTerms,
) -> list[ConversionModel]:
    """Fit the category encoder on materialized `train` data, then the classifiers concurrently.

    On large tables, gradient boosting runs first, on its own. Each of its hundreds of short stages
    needs all its tasks to finish, so it would otherwise queue behind long random forest tasks and
    cache its data on the few executors left idle.
    """
    class_sizes = count_by_class(train)
    validate_class_sizes(class_sizes, at_least=1)
    num_rows = sum(class_sizes.values())
    encoder = CategoryEncoder.fit(train)
    weighted = encoder.encode(with_time_features(train)).withColumns(
        {
            FEATURES_COLUMN: assemble_feature_vector(
                build_feature_columns(features, terms)
            ),
            WEIGHT: balanced_class_weight(class_sizes),
        }
    )
    solver_input = _prepare_solver_input(weighted, num_rows, "session_id")

    def fit(classifier: Classifier) -> ConversionModel:
        fitted = classifier.estimator(num_rows).fit(solver_input)
        ids = train.select("session_id")
        return ConversionModel(
            classifier.name, fitted, features, encoder, terms, training_ids=ids
        )

    sequential_models = {
        index: fit(classifier)
        for index, classifier in enumerate(classifiers)
        if isinstance(classifier, GradientBoosting) and num_rows > ROWS_PER_TASK
    }
    pending_fits = {
        index: partial(fit, classifier)
        for index, classifier in enumerate(classifiers)
        if index not in sequential_models
    }
    models = sequential_models | dict(
        zip(pending_fits, run_concurrently(train.sparkSession, pending_fits.values()))
    )
    return [models[index] for index in sorted(models)]


def score_examples(model: ConversionModel, examples: DataFrame) -> DataFrame:
    """Return the predicted `score` and true `converted` label expected by the metric functions."""
    return model.score_visits(examples).select(
        F.col("probability").alias("score"), (F.col(TARGET) == 1).alias("converted")
    )


def fit_and_evaluate(
    train: DataFrame,
    test: DataFrame,
    classifiers: Sequence[Classifier],
    features: tuple[str, ...],
    terms: BusinessTerms,
) -> list[ConversionModel]:
    """Run `fit_models` and attach each model's scores and exact ROC AUC on the `test` set."""

    def evaluate(model: ConversionModel) -> ConversionModel:
        scores = materialize(score_examples(model, test))
        return replace(
            model, test_auc=compute_roc_auc(scores).first()["auc"], test_scores=scores
        )

    models = fit_models(train, classifiers, features, terms)
    return run_concurrently(
        train.sparkSession, [partial(evaluate, model) for model in models]
    )


def fit_coefficients(
    examples: DataFrame, features: Sequence[str], terms: BusinessTerms
) -> dict[str, float]:
    """Fit a logistic regression to convergence and return its coefficients and `intercept`.

    The features have low cardinality, so visits are pre-aggregated into distinct combinations
    weighted by count. The optimum is the same, and iteration cost no longer grows with traffic.
    """
    features_df = with_time_features(examples).select(
        TARGET, *build_feature_columns(features, terms)
    )
    aggregated = materialize(
        features_df.groupBy(TARGET, *features).agg(F.count("*").alias(WEIGHT))
    )
    class_sizes = dict(aggregated.groupBy(TARGET).agg(F.sum(WEIGHT)).collect())
    validate_class_sizes(class_sizes, at_least=1)
    logistic = Logistic()
    vectors = aggregated.withColumn(
        FEATURES_COLUMN, assemble_feature_vector([F.col(name) for name in features])
    )
    solver_input = _prepare_solver_input(vectors, aggregated.count(), TARGET, *features)
    estimator = (
        logistic.estimator(sum(class_sizes.values())).setWeightCol(WEIGHT).setTol(0.0)
    )
    fitted = estimator.fit(solver_input)
    initial_coefs = np.append(fitted.coefficients.toArray(), fitted.intercept)
    refined_coefs = _newton_step(aggregated, features, initial_coefs, logistic)
    return dict(zip([*features, "intercept"], refined_coefs.tolist()))


def _newton_step(
    aggregated: DataFrame,
    features: Sequence[str],
    coefs: np.ndarray,
    logistic: Logistic,
) -> np.ndarray:
    """Refine the coefficients with one Newton-Raphson step.

    MLlib stops when the loss plateaus, at about seven digits of precision. One step doubles that.
    """
    inputs = [*map(F.col, features), F.lit(1.0)]
    margin = sum(value * coef for value, coef in zip(inputs, coefs.tolist()))
    scored = aggregated.withColumn("chance", 1 / (1 + F.exp(-margin)))
    prob, weight = F.col("chance"), F.col(WEIGHT)
    residual = weight * (prob - F.col(TARGET))
    curvature = weight * prob * (1 - prob)
    gradient, hessian = scored.agg(
        F.array(*(F.sum(residual * a) for a in inputs)),
        F.array(
            *(F.array(*(F.sum(curvature * a * b) for b in inputs)) for a in inputs)
        ),
    ).first()
    penalty = np.diag([1 / logistic.inverse_penalty] * len(features) + [0.0])
    return coefs - np.linalg.solve(hessian + penalty, gradient + penalty @ coefs)
