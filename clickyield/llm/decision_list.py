"""Ordered if-then rules, learned by sequential covering with reduced-error pruning.

Based on Fürnkranz and Widmer, "Incremental reduced error pruning" (1994), and Cohen, "Fast
effective rule induction" (1995).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RULES = 32
MAX_CONDITIONS = 6
MIN_RULE_COVERAGE = 3

_SPLITS_PER_RULE = 3
_SEED = 42

type Features = pd.DataFrame | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features):
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Features):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that predict the target class. Rows that match no rule get the other class."""

    rules: tuple[Rule, ...]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build one CASE expression that returns the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def learn_decision_list(features: pd.DataFrame, is_target: np.ndarray) -> DecisionList:
    """Repeatedly learn a rule and remove the rows it covers, until no acceptable rule is found."""
    rules: list[Rule] = []
    rng = np.random.default_rng(_SEED)
    while len(rules) < MAX_RULES and (
        rule := _learn_next_rule(features, is_target, rng)
    ):
        rules.append(rule)
        uncovered = ~rule.holds(features).to_numpy()
        features = features[uncovered]
        is_target = is_target[uncovered]
    return DecisionList(tuple(rules))


def _learn_next_rule(
    features: pd.DataFrame, is_target: np.ndarray, rng: np.random.Generator
) -> Rule | None:
    """Grow a rule on 2/3 of the rows and prune it on the rest, where precision must exceed 50%."""
    for _ in range(_SPLITS_PER_RULE):
        holdout = rng.permutation(len(features)) % 3 == 0
        conditions = _grow_rule(features[~holdout], is_target[~holdout])
        if not conditions:
            continue
        candidates = [
            Rule(conditions[:length]) for length in range(1, len(conditions) + 1)
        ]
        margins = [
            _margin(rule, features[holdout], is_target[holdout]) for rule in candidates
        ]
        pruned = candidates[int(np.argmax(margins))]
        if (
            max(margins) > 0
            and _margin(pruned, features, is_target) >= MIN_RULE_COVERAGE
        ):
            return pruned
    return None


def _margin(rule: Rule, features: pd.DataFrame, is_target: np.ndarray) -> int:
    """Return the rule's true positives minus its false positives."""
    covered_labels = is_target[rule.holds(features).to_numpy()]
    return 2 * int(covered_labels.sum()) - len(covered_labels)


def _grow_rule(features: pd.DataFrame, is_target: np.ndarray) -> tuple[Condition, ...]:
    conditions: list[Condition] = []
    while is_target.any() and not is_target.all() and len(conditions) < MAX_CONDITIONS:
        splits = [
            split
            for name in features
            for split in _find_best_splits(features[name], is_target)
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features).to_numpy()
        features, is_target = features[covered], is_target[covered]
    return tuple(conditions)


def _find_best_splits(
    feature: pd.Series, is_target: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the best lower and upper bound conditions for a feature, each with its FOIL gain."""
    values, inverse = np.unique(feature.to_numpy(), return_inverse=True)
    if len(values) < 2:
        return []
    rows_below = np.cumsum(np.bincount(inverse))[:-1]
    targets_below = np.cumsum(np.bincount(inverse, is_target))[:-1]
    counts_by_side = {
        True: (len(is_target) - rows_below, is_target.sum() - targets_below),
        False: (rows_below, targets_below),
    }
    splits = []
    for above, (row_counts, target_counts) in counts_by_side.items():
        gains = target_counts * np.log(
            np.maximum(target_counts, 1) / row_counts / is_target.mean()
        )
        best_idx = int(gains.argmax())
        threshold = _pick_rounded_threshold(
            float(values[best_idx]), float(values[best_idx + 1])
        )
        splits.append(
            (float(gains[best_idx]), Condition(feature.name, above, threshold))
        )
    return splits


def _pick_rounded_threshold(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )
