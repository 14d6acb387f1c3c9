import math
from collections import Counter

import pytest

from clickyield.operators import sampling
from clickyield.plans import estimates, features, visits
from tests.support import rows


@pytest.fixture
def population(spark):
    """Return 5,003 visits with a 1-in-30 conversion rate, heavily skewed toward one medium."""
    return spark.range(5_003, numPartitions=3).selectExpr(
        "concat('s', id) AS session_id",
        "id % 30 = 0 AS converted",
        "CASE WHEN id < 30 THEN 'small' WHEN id = 30 THEN 'one' WHEN id > 99 THEN 'big' END medium",
        "id DIV 1000 AS month",
    )


@pytest.mark.parametrize("size", [0, 1, 500, 5_002, 5_003, 9_999])
def test_sample_exact_returns_requested_size(population, size):
    sample = rows(sampling.sample_exact(population, size))
    assert len(sample) == len(set(sample)) == min(size, 5_003)
    assert set(sample) <= set(rows(population))


def test_prefiltered_sample_matches_prefix_of_full_sort(population):
    sorted_df = population.orderBy(sampling._sampling_hash(sampling.SEED, "sample"))
    for size in (100, 4_900):
        assert rows(sampling.sample_exact(population, size)) == rows(
            sorted_df.limit(size)
        )


def test_sample_is_uniformly_distributed(population):
    month_counts = Counter(
        month for (month,) in rows(sampling.sample_exact(population, 1_000), "month")
    )
    assert all(
        abs(month_counts[month] - 200) < 4 * math.sqrt(200) for month in range(5)
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.sample_exact(df, 300, seed),
        lambda df, seed: sampling.with_holdout(df, "converted", seed=seed),
        lambda df, seed: sampling.with_folds(df, "converted", 3, seed),
    ],
    ids=["sample", "holdout", "folds"],
)
def test_sampling_depends_on_seed_but_not_partitioning(population, configure, draw):
    baseline = rows(draw(population, 42))
    assert rows(draw(population, 43)) != baseline
    configure("spark.sql.shuffle.partitions", "37")
    assert rows(draw(population.repartition(11), 42)) == baseline


def test_holdout_size_is_rounded_20_percent_of_each_class(spark):
    sizes = range(1, 14)
    classes_df = spark.range(1, 14).selectExpr(
        "id AS size", "explode(sequence(1, id)) AS number"
    )
    split_df = sampling.with_holdout(
        classes_df.selectExpr("size", "concat(size, '-', number) AS session_id"), "size"
    )
    holdout_counts = Counter(
        size for (size,) in rows(split_df.filter("is_test"), "size")
    )
    assert split_df.count() == sum(sizes)
    assert [holdout_counts[size] for size in sizes] == [
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        2,
        2,
        2,
        2,
        2,
        3,
    ]


def test_holdout_is_independent_of_sample(population):
    sample_ids = set(rows(sampling.sample_exact(population, 1_000), "session_id"))
    holdout_ids = rows(
        sampling.with_holdout(population, "converted").filter("is_test"), "session_id"
    )
    assert 150 < len(sample_ids.intersection(holdout_ids)) < 250


def test_remainder_rows_are_assigned_to_lowest_folds(population):
    fold_counts_df = (
        sampling.with_folds(population, "converted", 3)
        .groupBy("converted", "fold_no")
        .count()
    )
    assert [count for *_, count in rows(fold_counts_df)] == [
        1_612,
        1_612,
        1_612,
        56,
        56,
        55,
    ]


def test_rate_estimates_sample_at_least_10_percent_of_each_group(population):
    estimates_df = sampling.estimate_conversion_rates(population, "medium")
    sizes = rows(estimates_df, "medium", "visits", "sample_visits")
    assert sizes == [("big", 4_903, 491), ("one", 1, 1), ("small", 30, 3)]
    rates = dict(rows(estimates_df, "medium", "approx_cr_pct"))
    assert rates["one"] == 100
    assert rates["big"] == pytest.approx(100 / 30, abs=2.5)


def test_sampling_queries_are_consistent_with_labelled_visits(spark, any_tables):
    visits_by_id = {
        row.session_id: row for row in visits.label_visits(spark, any_tables).collect()
    }

    sample = features.sample_visits_exact(spark, any_tables).collect()
    assert (
        len(sample) == len({row.session_id for row in sample}) == len(visits_by_id) // 2
    )
    assert all(
        row.utm_medium == visits_by_id[row.session_id].utm_medium for row in sample
    )

    split = features.stratified_split(spark, any_tables).collect()
    assert sorted(row[:2] for row in split) == sorted(
        (k, v.converted) for k, v in visits_by_id.items()
    )
    for target in (0, 1):
        is_test_flags = [row.is_test for row in split if row.target == target]
        assert abs(sum(is_test_flags) - len(is_test_flags) / 5) < 0.5

    for row in estimates.sampled_conversion_rates(spark, any_tables).collect():
        outcomes = [
            v.converted for v in visits_by_id.values() if v.utm_medium == row.utm_medium
        ]
        assert (row.visits, row.sample_visits) == (
            len(outcomes),
            -(-len(outcomes) // 10),
        )
        expected = row.sample_visits * sum(outcomes) / len(outcomes)
        assert abs(row.sample_conversions - expected) <= 5 * math.sqrt(expected) + 1
