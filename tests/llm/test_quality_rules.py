from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickyield.llm import queries, queries_sql
from clickyield.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from clickyield.llm.examples import in_fold
from clickyield.llm.quality_rules import apply_quality_rules
from tests.llm.corpora import (
    documents,
    compute_confusion_matrix,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows

NO_RULES = DecisionList(())


def make_distinct_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(count))


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus", "generated_tables"])
def test_quality_counts_match_sql(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    actual = rows(queries.quality_rule_verdicts(spark, data_dir))
    expected = fetch_sql_rows(data_dir, queries_sql.BASE_QUALITY_COUNTS)
    assert Counter(row[:-2] for row in actual) == Counter(expected)
    assert all(
        kept == (not failed and rule is None) for *_, failed, kept, rule in actual
    )


def test_base_rules_at_threshold_boundaries(spark):
    repeated_phrase = f"{make_distinct_words(9)} x {make_distinct_words(9)}"
    texts = [
        make_distinct_words(19),
        make_distinct_words(20),
        f"{repeated_phrase} {make_distinct_words(41, 'v')}",
        f"{repeated_phrase} {make_distinct_words(40, 'v')}",
        None,
    ]
    docs_df = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    result_df = apply_quality_rules(docs_df, NO_RULES)
    assert rows(
        result_df, "doc_id", "n_words", "n_repeat_words", "base_failed", "kept"
    ) == [
        (0, 19, 0, True, False),
        (1, 20, 0, False, True),
        (2, 60, 18, False, True),
        (3, 59, 18, True, False),
        (4, 0, 0, True, False),
    ]


def test_decision_list_recovers_two_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((6_000, 4)), columns=list("abcd"))
    true_labels = (
        (features.a > 0.7) & (features.b <= 0.4) | (features.c > 0.9)
    ).to_numpy()
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.02)
    model = learn_decision_list(features[:4_000], noisy_labels[:4_000])
    rule_features = [
        {condition.feature for condition in rule.conditions} for rule in model.rules
    ]
    assert (
        {"a", "b"} in rule_features
        and {"c"} in rule_features
        and len(rule_features) <= 4
    )
    predictions = np.any([rule.holds(features[4_000:]) for rule in model.rules], axis=0)
    assert np.mean(predictions == true_labels[4_000:]) > 0.99


@pytest.mark.parametrize("labels", [[], [True] * 9, [False] * 9, [True, False] * 9])
def test_learns_no_rules_from_single_class_or_constant_features(labels):
    features = pd.DataFrame({"constant": [1.0] * len(labels)})
    assert learn_decision_list(features, np.array(labels, bool)) == NO_RULES


def test_rules_apply_in_order_without_a_shuffle(spark):
    is_short = Condition("words", False, 30)
    is_symbol_heavy = Condition("symbols_per_word", True, 0.5)
    rules = DecisionList((Rule((is_short, is_symbol_heavy)), Rule((is_symbol_heavy,))))
    texts = [
        make_distinct_words(25, "#"),
        make_distinct_words(35, "#"),
        make_distinct_words(25),
    ]
    ids_df = spark.range(3).select(F.col("id").alias("doc_id"))
    result_df = apply_quality_rules(
        ids_df.withColumn("text", F.lit(texts)[F.col("doc_id")]), rules
    )
    assert rows(result_df, "doc_id", "kept", "rule") == [
        (0, False, "words <= 30 AND symbols_per_word > 0.5"),
        (1, False, "symbols_per_word > 0.5"),
        (2, True, None),
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_holdout_predictions_agree_with_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    result_df = queries.quality_rule_verdicts(spark, data_dir)
    holdout_df = result_df.where(
        in_fold(*queries.QUALITY_HOLDOUT) & ~F.col("base_failed")
    )
    confusion_matrix = compute_confusion_matrix(holdout_df, data_dir, "quality", "kept")
    assert confusion_matrix[0, 0] > 30 * confusion_matrix[0, 1]
    assert confusion_matrix[1, 1] > 100 * confusion_matrix[1, 0]
