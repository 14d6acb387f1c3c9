"""Supported classifiers and their hyperparameters."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from clickyield.models.features import FEATURES_COLUMN
from clickyield.operators.sampling import SEED

TARGET = "target"
WEIGHT = "weight"


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression on unstandardized features.

    Minimizes `inverse_penalty` * summed log loss + half the sum of squared coefficients.
    """

    name: ClassVar[str] = "logistic"
    inverse_penalty: float = 1.0
    max_iterations: int = 1_000

    def estimator(self, num_rows: int) -> LogisticRegression:
        # MLlib averages the loss instead of summing it, so divide the penalty by the row count.
        return LogisticRegression(
            featuresCol=FEATURES_COLUMN,
            labelCol=TARGET,
            family="binomial",
            regParam=1 / (self.inverse_penalty * num_rows),
            standardization=False,
            maxIter=self.max_iterations,
        )


@dataclass(frozen=True)
class RandomForest:
    """Random forest with balanced class weights, since conversions are rare."""

    name: ClassVar[str] = "random_forest"
    depth: int = 10
    trees: int = 100
    seed: int = SEED

    def estimator(self, num_rows: int) -> RandomForestClassifier:
        return RandomForestClassifier(
            featuresCol=FEATURES_COLUMN,
            labelCol=TARGET,
            weightCol=WEIGHT,
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=self.seed,
        )


@dataclass(frozen=True)
class GradientBoosting:
    """Gradient-boosted trees with unweighted log loss."""

    name: ClassVar[str] = "gradient_boosting"
    depth: int = 5
    trees: int = 100
    learning_rate: float = 0.1
    seed: int = SEED

    def estimator(self, num_rows: int) -> GBTClassifier:
        return GBTClassifier(
            featuresCol=FEATURES_COLUMN,
            labelCol=TARGET,
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            seed=self.seed,
        )


Classifier = Logistic | RandomForest | GradientBoosting
FittedClassifier = (
    LogisticRegressionModel | RandomForestClassificationModel | GBTClassificationModel
)

FITTED_TYPES = {
    Logistic.name: LogisticRegressionModel,
    RandomForest.name: RandomForestClassificationModel,
    GradientBoosting.name: GBTClassificationModel,
}
