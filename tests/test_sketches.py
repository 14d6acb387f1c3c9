"""Test that approximate aggregations stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickyield.operators import sketches
from clickyield.operators.metrics import compute_roc_auc
from clickyield.plans import estimates, evaluation, visits
from clickyield.sources.tables import read_table
from tests.support import make_df, get_physical_plan, rows


def assert_frequent_item_estimates(
    approx_counts: dict[str, int], exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    assert {
        value for value, count in exact_counts.items() if count >= total / 1_000
    } <= set(approx_counts)
    for value, estimate in approx_counts.items():
        assert exact_counts[value] >= total / 2_000
        assert abs(estimate - exact_counts[value]) <= total / 4_000


def test_approx_distinct_sessions(spark, any_tables):
    sessions_by_action = defaultdict(list)
    hits_df = read_table(spark, any_tables, "web_hits")
    for action, session_id in rows(hits_df, "event_action", "session_id"):
        sessions_by_action[action].append(session_id)
    actual = estimates.approx_distinct_sessions(spark, any_tables).collect()
    assert {row.event_action for row in actual} == set(sessions_by_action) - {None}
    for action, hit_count, estimate in actual:
        assert hit_count == len(sessions_by_action[action])
        assert estimate == pytest.approx(
            len(set(sessions_by_action[action]) - {None}), rel=0.03, abs=1
        )


def test_approx_distinct_handles_high_cardinality_nulls_and_empty_strings(spark):
    high_cardinality_df = spark.range(500_000).selectExpr(
        "'many' AS kind", "string(id) AS value"
    )
    edge_cases_df = make_df(
        spark, "kind string, value string", [("none", None), ("blank", "")]
    )
    actual_df = sketches.approx_distinct_by(
        high_cardinality_df.union(edge_cases_df), "kind", "value"
    )
    expected = {"many": pytest.approx(500_000, rel=0.03), "none": 0, "blank": 1}
    assert dict(rows(actual_df, "kind", "distinct")) == expected


def test_approx_frequent_pages(spark, any_tables):
    paths_df = (
        read_table(spark, any_tables, "web_hits").select("hit_page_path").dropna()
    )
    actual = rows(
        estimates.approx_frequent_pages(spark, any_tables),
        "hit_page_path",
        "approx_hits",
    )
    assert_frequent_item_estimates(
        dict(actual), Counter(path for (path,) in paths_df.collect())
    )


def test_approx_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    rare_df = spark.range(900_000, numPartitions=12).select(
        F.col("id").cast("string").alias("value")
    )
    near_threshold_df = spark.range(1, 101, numPartitions=4).selectExpr(
        "explode(array_repeat(concat('v', id), int(id * 20))) AS value"
    )
    actual_df = sketches.approx_frequent_values(
        rare_df.union(near_threshold_df).repartition(16), "value"
    )
    exact_counts = {str(n): 1 for n in range(900_000)} | {
        f"v{n}": n * 20 for n in range(1, 101)
    }
    assert_frequent_item_estimates(dict(actual_df.collect()), exact_counts)


def test_approx_hit_count_quantiles(spark, any_tables):
    hit_counts = defaultdict(list)
    for visit in (
        visits.visit_hit_counts(spark, any_tables).orderBy("total_events").collect()
    ):
        hit_counts[visit.target_events > 0].append(visit.total_events)
    actual = estimates.approx_hit_count_quantiles(spark, any_tables).collect()
    assert len(actual) == 5 * len(hit_counts)
    for converted, pct, row_count, value in actual:
        min_rank = bisect_left(hit_counts[converted], value) + 1
        max_rank = bisect_right(hit_counts[converted], value)
        tolerance = row_count / 1_000 + 1
        assert row_count == len(hit_counts[converted])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= row_count * pct / 100 <= max_rank + tolerance


def test_tree_merged_sketches_stay_within_error_bounds(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(sketches, "MERGE_FAN_IN", 2)
    row_count = 400_000
    df = spark.range(row_count, numPartitions=11).selectExpr(
        "'all' AS kind", "id", "if(id % 3 = 0, 'hot', string(id)) AS value"
    )
    distinct_df = sketches.approx_distinct_by(df, "kind", "id")
    frequent_df = sketches.approx_frequent_values(df, "value")
    percentiles_df = sketches.approx_percentiles(df, "kind", "id", [1, 50, 99])
    # Expect four shuffles: the tree merge goes from 8 shards to 4, 2 and 1.
    assert {
        get_physical_plan(result).count("Exchange")
        for result in (distinct_df, frequent_df, percentiles_df)
    } == {4}
    assert rows(distinct_df) == [("all", row_count, pytest.approx(row_count, rel=0.03))]
    assert rows(frequent_df) == [
        ("hot", pytest.approx(row_count / 3, abs=row_count / 4_000))
    ]
    expected = [
        (pct, row_count, pytest.approx(row_count * pct / 100, abs=row_count / 1_000))
        for pct in (1, 50, 99)
    ]
    assert rows(percentiles_df, "pct", "rows", "value") == expected


def test_approx_roc_auc(spark, any_tables):
    exact = (
        evaluation.roc_auc(spark, any_tables)
        .filter("score_name = 'last_hit_time'")
        .first()
    )
    estimate = estimates.approx_roc_auc(spark, any_tables).first()
    assert estimate == pytest.approx(exact[1:], abs=0.003)


@pytest.mark.parametrize(
    "score",
    [
        lambda rng, label: 10 ** (rng.random() * 250 + 30 * label),
        lambda rng, label: 0.5 + rng.random() * 1e-9 if label else rng.random(),
        lambda rng, label: 0.0 if rng.random() < 0.9 else rng.gauss(label, 1),
        lambda rng, label: (
            1.0 if label else 1.0 + rng.choice([-1e-15, 0, 1e-15, 1e-15])
        ),
    ],
    ids=["vast range", "narrow class", "one heavy tie", "beside a tie"],
)
def test_binned_roc_auc_with_skewed_scores(spark, score):
    rng = random.Random(9)
    labels = [rng.random() < 0.05 for _ in range(40_000)]
    data = [(score(rng, label), label) for label in labels]
    scored_df = make_df(spark, "score double, converted boolean", data)
    exact = compute_roc_auc(scored_df).first()
    assert sketches.compute_binned_roc_auc(scored_df).first() == pytest.approx(
        exact, abs=0.003
    )
