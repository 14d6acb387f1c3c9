"""Cross-validation and out-of-time validation of conversion models."""

from collections.abc import Sequence
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.models.classifiers import TARGET, Classifier
from clickyield.models.features import drop_unused_text_columns
from clickyield.models.training import (
    count_by_class,
    fit_and_evaluate,
    fit_models,
    validate_class_sizes,
)
from clickyield.operators.frames import create_literal_df
from clickyield.operators.sampling import SEED, with_folds
from clickyield.scratch import materialize
from clickyield.session import run_concurrently
from clickyield.terms import BusinessTerms

FOLD_RESULTS_SCHEMA = (
    "model_name string, fold_no int, test_rows bigint, test_conversions bigint, "
    "test_auc double, mean_auc double, is_best boolean"
)


def cross_validate(
    examples: DataFrame,
    classifiers: Sequence[Classifier],
    features: tuple[str, ...],
    terms: BusinessTerms,
    folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Run stratified k-fold cross-validation, refitting the encoder and classifiers per fold.

    `is_best` marks the highest mean ROC AUC; ties go to the classifier listed first.
    """
    pruned_df = materialize(drop_unused_text_columns(examples, features))
    folds_df = materialize(with_folds(pruned_df, TARGET, folds, seed))
    validate_class_sizes(count_by_class(folds_df), at_least=folds)

    def evaluate_fold(fold_no: int) -> list[tuple]:
        test = folds_df.filter(F.col("fold_no") == fold_no)
        train = folds_df.filter(F.col("fold_no") != fold_no)
        class_sizes = count_by_class(test)
        return [
            (
                model.name,
                fold_no,
                sum(class_sizes.values()),
                class_sizes[1],
                model.test_auc,
            )
            for model in fit_and_evaluate(train, test, classifiers, features, terms)
        ]

    spark = examples.sparkSession
    per_fold = run_concurrently(
        spark, [partial(evaluate_fold, i + 1) for i in range(folds)]
    )
    per_classifier = list(zip(*per_fold))
    mean_aucs = [fmean(auc for *_, auc in results) for results in per_classifier]
    best_index = mean_aucs.index(max(mean_aucs))
    rows = [
        (*result, mean_aucs[index], index == best_index)
        for index, results in enumerate(per_classifier)
        for result in results
    ]
    return create_literal_df(spark, rows, FOLD_RESULTS_SCHEMA)


def score_latest_month(
    examples: DataFrame,
    classifier: Classifier,
    features: tuple[str, ...],
    terms: BusinessTerms,
) -> DataFrame:
    """Score the latest calendar month with a model trained only on earlier months."""
    dated = materialize(examples.filter("visit_date IS NOT NULL"))
    month_start = dated.agg(F.trunc(F.max("visit_date"), "month")).first()[0]
    is_latest = F.col("visit_date") >= F.lit(month_start)
    [model] = fit_models(dated.filter(~is_latest), [classifier], features, terms)
    return model.score_visits(dated.filter(is_latest))
